"""Test deep hierarchies and large code sets against reference Naive Bayes on synthetic data."""

import math
import random
from collections import Counter

from tests.comparing import assert_rows
from tests.small_corpus import make_corpus_df, make_docs_df
from topicsieve import Tokenizer
from topicsieve.operators import topics
from topicsieve.sources import folders
from topicsieve.sources.tables import create_local_dataframe


def ranked(training_rows: list[tuple], codes: list[str], text: str) -> list[tuple]:
    label_counts = Counter(
        code
        for _, labels in training_rows
        for code in labels.split(",")
        if code in codes
    )
    word_counts = {code: Counter() for code in label_counts}
    for training_text, labels in training_rows:
        for code in label_counts.keys() & labels.split(","):
            word_counts[code].update(training_text.split())
    vocab_size = len(set().union(*word_counts.values()))
    scores = {
        code: math.log(
            (label_counts[code] + 1) / (label_counts.total() + len(label_counts))
        )
        + sum(
            math.log((counts[word] + 1) / (counts.total() + vocab_size))
            for word in text.split()
        )
        for code, counts in word_counts.items()
    }
    return sorted(
        scores.items(), key=lambda pair: (round(pair[1], 6), pair[0]), reverse=True
    )


def test_predict_path_writes_one_table_regardless_of_tree_depth(spark, monkeypatch):
    write_calls = []
    original_write = folders.write_table
    monkeypatch.setattr(
        folders,
        "write_table",
        lambda *a, **k: write_calls.append(a) or original_write(*a, **k),
    )
    tree = [
        (f"{side}{depth}", f"L{depth - 1}" if depth else None)
        for depth in range(6)
        for side in "LR"
    ]
    training_rows = [(f"{code.lower()} shared", code) for code, _ in tree]
    texts = ["l0 l1 l2 l3 l4 l5 new", "l0 l0 r0 l1", "shared", ""]
    expected = []
    for doc_id, text in enumerate(texts[:-1]):
        for depth in range(6):
            expected.append(
                (
                    doc_id,
                    depth + 1,
                    *ranked(training_rows, [f"L{depth}", f"R{depth}"], text)[0],
                )
            )
            if expected[-1][2].startswith("R"):
                break
    corpus_df = make_corpus_df(spark, training_rows)
    codes_df = create_local_dataframe(spark, tree, "code STRING, parent_code STRING")
    paths_df = topics.predict_path(
        corpus_df, corpus_df, make_docs_df(spark, texts), codes_df, Tokenizer()
    )
    assert_rows(paths_df, expected)
    assert len(expected) == 10 and len(write_calls) == 1
