"""DuckDB SQL reference queries for the training and classification jobs."""

from topicsieve.plans.shared_sql import (
    ALL_EXAMPLES,
    ALL_TEST_TOKENS,
    IS_NUMBER,
    MODEL,
    PREDICTIONS,
    TEST_SCORES,
    TEST_TOKENS,
    mentions,
    model,
    scores,
    statement,
    tokens,
    word_counts,
)

TRAIN_MODEL = statement(MODEL, word_counts())

CLASS_STATISTICS = statement(
    MODEL,
    """SELECT label, class_docs, class_tokens::BIGINT AS class_tokens,
        (SELECT count(*) FROM counts WHERE counts.label = classes.label) AS class_words,
        (sum(class_docs) OVER ())::BIGINT AS total_docs, (count(*) OVER ())::INT AS n_classes,
        vocabulary, log_prior
    FROM classes""",
)

_LIKELIHOODS = """likelihoods AS (
    SELECT token, label, coalesce(n, 0) AS n,
        ln((coalesce(n, 0) + 1) / (class_tokens + vocabulary)) AS log_likelihood
    FROM (SELECT DISTINCT token FROM {words}) CROSS JOIN classes
    LEFT JOIN counts USING (token, label))"""

_TEST_BAGS = (
    "test_bags AS (SELECT doc_id, token, count(*) AS tf FROM test_tokens GROUP BY ALL)"
)

TOKEN_LOG_LIKELIHOODS = statement(
    MODEL, _LIKELIHOODS.format(words="counts"), "SELECT * FROM likelihoods"
)

TOP_WORDS_PER_CLASS = statement(
    MODEL,
    """ratios AS (
        SELECT label, token, n, round(ln((n + 1) / (class_tokens + vocabulary)) - ln(
            (sum(n) OVER (PARTITION BY token) - n + 1)
            / (sum(n) OVER () - class_tokens + vocabulary)), 6) AS log_ratio
        FROM counts JOIN classes USING (label))""",
    """SELECT label,
        (row_number() OVER (PARTITION BY label ORDER BY log_ratio DESC, token))::INT AS place,
        token, n, log_ratio
    FROM ratios QUALIFY place <= 50""",
)

LOOKUP_TOKEN_COUNTS = statement(
    MODEL,
    TEST_TOKENS,
    _TEST_BAGS,
    """SELECT doc_id, token, tf, count(n) > 0 AS seen,
        coalesce(max(n) FILTER (label = 'CCAT'), 0) AS n_ccat,
        coalesce(max(n) FILTER (label = 'ECAT'), 0) AS n_ecat,
        coalesce(max(n) FILTER (label = 'GCAT'), 0) AS n_gcat,
        coalesce(max(n) FILTER (label = 'MCAT'), 0) AS n_mcat
    FROM test_bags LEFT JOIN counts USING (token) GROUP BY ALL""",
)

DOCUMENT_CLASS_SCORES = statement(
    TEST_SCORES,
    """SELECT doc_id, label, log_score,
        round(odds / sum(odds) OVER (PARTITION BY doc_id), 6) AS probability, place FROM scores""",
)

PREDICT_DOCUMENTS = statement(TEST_SCORES, PREDICTIONS)

EXPLAIN_PREDICTIONS = statement(
    TEST_SCORES,
    _TEST_BAGS,
    _LIKELIHOODS.format(words="test_tokens"),
    """contributions AS (
        SELECT doc_id, prediction, s.label AS runner_up, t.token, tf,
            round(tf * (a.log_likelihood - b.log_likelihood), 6) AS contribution
        FROM predictions JOIN scores s USING (doc_id) JOIN test_bags t USING (doc_id)
        JOIN likelihoods a ON a.token = t.token AND a.label = prediction
        JOIN likelihoods b ON b.token = t.token AND b.label = s.label
        WHERE s.place = 2)""",
    """SELECT doc_id,
        (row_number() OVER (PARTITION BY doc_id ORDER BY contribution DESC, token))::INT AS place,
        prediction, runner_up, token, tf, contribution
    FROM contributions QUALIFY place <= 3""",
)

PREDICT_DOCUMENT_LANGUAGE = statement(
    "training AS (SELECT doc_id, text, lang AS labels FROM documents WHERE doc_id % 5 <> 0)",
    "held_out AS (SELECT * FROM documents WHERE doc_id % 5 = 0)",
    tokens("train_tokens", "training", keep=f"NOT {IS_NUMBER}"),
    tokens("test_tokens", "held_out", keep=f"NOT {IS_NUMBER}"),
    mentions("mentions", "training", classes="('DE', 'EN', 'ES', 'FR')"),
    model(ALL_EXAMPLES),
    scores(ALL_TEST_TOKENS),
    PREDICTIONS,
)
