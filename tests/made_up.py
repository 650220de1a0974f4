"""Synthetic test tables. The malformed text and label lines are intentional."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from topicsieve.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

# Falls in the hour skipped when US daylight saving time starts.
START = datetime(2024, 3, 10, 2, 30)

CLASS_WORDS = {
    "CCAT": ["firm", "profit", "merger", "Profit,", "board"],
    "ECAT": ["deficit", "inflation", "budget", "größe", "trade"],
    "GCAT": ["vote", "minister", "law", "выборы", "court"],
    "MCAT": ["stocks", "bond", "yields", "rally", "📈"],
}
FILLER_WORDS = "the THE said of it's 42 3. NaN 1,000 5% &amp; ${x} \\".split()
SPACES = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\u00a0", "\u2028", "\x1f"]
EMPTY_TEXTS = [None, "", " \t ", "the 42 of", "never-seen-before"]
EDGE_CASE_LABEL_LINES = [
    None,
    "",
    *"ecat|GCAT, ECAT|MCAT,MCAT|GCAT;ECAT|CCAT,,|C2|LOOP1|STRAY".split("|"),
]
TOPIC_CODES = [
    *[(label, None) for label in CLASS_WORDS],
    *[(f"C{number}", "CCAT") for number in range(1, 20)],
    ("C1A", "C1"),
    ("C1B", "C1"),
    ("E1", "ECAT"),
    ("G1", "GCAT"),
    ("G2", "GCAT"),
    ("m1", "MCAT"),
    ("STRAY", "UNLISTED"),
    ("LOOP1", "LOOP2"),
    ("LOOP2", "LOOP1"),
    ("SELF", "SELF"),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as a Parquet file with the schema of the standard table ``name``."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every standard table to ``data_dir``; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Build tables with nulls, ties, negative ids, duplicates, skewed keys and topic cycles."""
    rng = random.Random(seed)

    def random_story() -> tuple[str | None, str | None, str | None]:
        label = rng.choice([*CLASS_WORDS, "CCAT"])
        pool = [
            *CLASS_WORDS[label] * 2,
            *FILLER_WORDS,
            *rng.choice(list(CLASS_WORDS.values())),
        ]
        words = [
            *rng.choices(pool, k=rng.choice([0, 2, 6, 30, 300])),
            f"rare{rng.randrange(300)}",
        ]
        text = "".join(word + rng.choice(SPACES) for word in words)
        text = rng.choices([text, "no news today", rng.choice(EMPTY_TEXTS)], [6, 3, 1])[
            0
        ]
        subtopics = [code for code, _ in TOPIC_CODES if code[0].upper() == label[0]]
        codes = [
            label,
            *rng.sample(subtopics, 2),
            *rng.sample(list(CLASS_WORDS), rng.random() < 0.2),
        ]
        label_line = ",".join(codes)
        source = rng.choices(
            ["big-wire", "small-wire", "*", "", None], [12, 2, 1, 1, 1]
        )[0]
        return (
            source,
            text,
            rng.choice(EDGE_CASE_LABEL_LINES) if rng.random() < 0.2 else label_line,
        )

    def random_timestamp() -> datetime:
        return START + timedelta(hours=12 * rng.randrange(12))

    def append_random_suffix(text: str | None) -> str | None:
        return text and f"{text} {rng.choice('xy ')}"

    def random_label_line(story_id: int) -> str | None:
        return rng.choice([feed.get(story_id, random_story()), random_story()])[2]

    train = {doc_id: random_story() for doc_id in rng.sample(range(-300, 300), 240)}
    test = {doc_id: random_story() for doc_id in rng.sample(range(-100, 100), 70)}
    feed = {story_id: random_story() for story_id in range(60)}
    story_events = [
        (
            story_id,
            source,
            rng.choice([random_timestamp(), None]),
            random_timestamp(),
            append_random_suffix(text),
        )
        for story_id, (source, text, _) in feed.items()
    ]
    label_events = [
        (
            entry_id,
            story_id,
            random_timestamp(),
            random_timestamp(),
            random_label_line(story_id),
        )
        for entry_id, story_id in enumerate([*rng.choices(range(64), k=60), *[7] * 30])
    ]
    fixed_ids = [
        *rng.choices(list(train), k=30),
        *list(train)[:1] * 12,
        list(train)[-1],
        999,
        999,
    ]
    fixes = [
        (fix_id, doc_id, random_timestamp(), random_story()[2])
        for fix_id, doc_id in enumerate(fixed_ids)
    ]
    return {
        "train_docs": [(doc_id, *row[:2]) for doc_id, row in train.items()],
        "train_labels": [
            *[(doc_id, row[2]) for doc_id, row in train.items()][:-3],
            (998, "ECAT"),
        ],
        "test_docs": [(doc_id, *row[:2]) for doc_id, row in test.items()][2:],
        "test_labels": [(doc_id, row[2]) for doc_id, row in test.items()][:-3],
        "stop_words": [
            (word,)
            for word in [
                "The",
                "the",
                "of",
                "it's",
                "&amp;",
                "${x}",
                "\\",
                "42",
                "bond ",
                "",
                None,
            ]
        ],
        "topic_codes": [(code, parent, None) for code, parent in TOPIC_CODES],
        "word_weights": [
            *[
                ("FIRM", "ccat", weight)
                for weight in (2.0, 5.0, math.nan, math.inf, None)
            ],
            *[("vote", "GCAT", 0.0), ("law", "GCAT", -1.0), ("bond", "MCAT", 0.25)],
            (None, "ECAT", 2.0),
            ("trade", None, 2.0),
            ("trade ", "ECAT", 9.0),
            ("zzz", "C1", 3.0),
        ],
        "label_fixes": fixes + fixes[:5],
        "story_feed": story_events + story_events[:4] + story_events[7:8] * 30,
        "label_feed": label_events + label_events[:6],
        "documents": [
            (doc_id, row[1], rng.choice(["de", "EN", "en,fr", " es", None]))
            for doc_id, row in train.items()
        ],
        "submitted_labels": [
            (
                3 * doc_id,
                rng.choice([line and line[:4], line, *EDGE_CASE_LABEL_LINES[:3]]),
            )
            for doc_id, (_, _, line) in list(test.items())[5:]
        ],
    }


def make_single_class_tables() -> dict[str, list[tuple]]:
    """Build the edge-case tables with every training label set to the same class."""
    tables = make_edge_case_tables(seed=2)
    return tables | {
        "train_labels": [(doc_id, "ECAT,E1") for doc_id, _ in tables["train_labels"]]
    }


def make_training_only_tables() -> dict[str, list[tuple]]:
    """Build tables with one tokenizable training document, a class without tokens and no test set."""
    return {
        "train_docs": [(55, "wire", "firm profit firm"), (61, None, "12")],
        "train_labels": [(55, "CCAT,C1"), (61, "GCAT")],
        "topic_codes": [("CCAT", None, None), ("C1", "CCAT", None)],
        "documents": [(1, "ein Wort", "de")],
    }
