"""DuckDB SQL reference queries for the topic tree jobs."""

from topicsieve.plans.shared_sql import (
    ACCURACY,
    ALL_EXAMPLES,
    ALL_TEST_TOKENS,
    CORPUS,
    LINEAGE,
    TEST_TOKENS,
    TRAIN_TOKENS,
    mentions,
    model,
    scores,
    statement,
)

_NAMED_CODES = mentions("mentions", CORPUS, classes="(SELECT code FROM topic_codes)")

TOPIC_ROLLUP_COUNTS = statement(
    TRAIN_TOKENS,
    _NAMED_CODES,
    LINEAGE,
    """under AS (
        SELECT code, doc_id, bool_or(label = code) AS named
        FROM mentions JOIN lineage ON label = start GROUP BY ALL)""",
    "lengths AS (SELECT doc_id, count(*) AS length FROM train_tokens GROUP BY ALL)",
    """SELECT code, count(*) FILTER (named) AS n_named, count(doc_id) AS n_docs,
        coalesce(sum(length), 0)::BIGINT AS n_tokens
    FROM topic_codes LEFT JOIN under USING (code) LEFT JOIN lengths USING (doc_id) GROUP BY ALL""",
)

_FINE_SCORES = (
    TRAIN_TOKENS,
    TEST_TOKENS,
    "fine_codes AS (SELECT code FROM topic_codes WHERE parent_code IS NOT NULL)",
    mentions("mentions", CORPUS, classes="(SELECT code FROM fine_codes)"),
    model(ALL_EXAMPLES),
    scores(ALL_TEST_TOKENS),
)

PREDICT_FINE_TOPICS = statement(
    *_FINE_SCORES,
    "SELECT doc_id, place, label AS code, log_score FROM scores WHERE place <= 3",
)

_PATHS = (
    TRAIN_TOKENS,
    TEST_TOKENS,
    _NAMED_CODES,
    """siblings AS (
        SELECT code AS label, coalesce('under ' || parent_code, 'top') AS model
        FROM topic_codes)""",
    model("SELECT model, doc_id, label FROM mentions JOIN siblings USING (label)"),
    scores(
        "SELECT * FROM (SELECT DISTINCT model FROM siblings) CROSS JOIN test_tokens"
    ),
    """paths(doc_id, depth, code, log_score) AS (
        SELECT doc_id, 1, prediction, log_score FROM predictions WHERE model = 'top'
        UNION ALL SELECT p.doc_id, depth + 1, prediction, p.log_score
        FROM paths JOIN predictions p ON p.doc_id = paths.doc_id AND model = 'under ' || code)""",
)

PREDICT_TOPIC_PATH = statement(*_PATHS, "SELECT * FROM paths")

TOPIC_PATH_ACCURACY = statement(
    *_PATHS,
    LINEAGE,
    """due AS (
        SELECT DISTINCT doc_id, code FROM lineage JOIN (
            SELECT doc_id, unnest(string_split(labels, ',')) AS start FROM test_labels
        ) USING (start))""",
    """depths AS (
        SELECT doc_id, max(depth) AS gold_depth FROM due
        JOIN (SELECT start AS code, count(*) AS depth FROM lineage GROUP BY ALL) USING (code)
        GROUP BY ALL)""",
    """graded AS (
        SELECT depth, CASE WHEN depth <= gold_depth THEN due.code IS NOT NULL END AS correct
        FROM paths JOIN test_labels USING (doc_id) LEFT JOIN depths USING (doc_id)
        LEFT JOIN due USING (doc_id, code))""",
    f"""SELECT depth, count(*) - count(correct) AS n_too_shallow, {ACCURACY}
    FROM graded GROUP BY ALL""",
)
