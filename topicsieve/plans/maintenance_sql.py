"""DuckDB reference queries for the model maintenance jobs; each retrains from scratch."""

from topicsieve.plans.shared_sql import (
    ALL_EXAMPLES,
    ALL_TEST_TOKENS,
    GRADED,
    POOLED_TOKENS,
    STORIES,
    STORY_MENTIONS,
    STORY_SCORES,
    TEST_SCORES,
    TEST_TOKENS,
    TRAIN_TOKENS,
    TRAINING,
    mentions,
    model,
    scores,
    statement,
    word_counts,
)

SCORE_WITH_SAVED_MODEL = statement(
    STORY_SCORES, "SELECT doc_id AS story_id, prediction, log_score FROM predictions"
)

MERGE_MODELS = statement(
    TRAINING,
    TEST_TOKENS,
    mentions("test_mentions", "test_docs JOIN test_labels USING (doc_id)"),
    """all_tokens AS (
        SELECT 'a' || doc_id AS doc_id, token FROM train_tokens
        UNION ALL SELECT 'b' || doc_id, token FROM test_tokens)""",
    model(
        """SELECT 0 AS model, 'a' || doc_id AS doc_id, label FROM mentions
        UNION ALL SELECT 0, 'b' || doc_id, label FROM test_mentions""",
        words="all_tokens",
    ),
    word_counts(),
)

_CORRECTED_LABELS = """corrected AS (
        SELECT * FROM train_labels ANTI JOIN label_fixes USING (doc_id)
        UNION ALL SELECT doc_id, labels FROM label_fixes
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fixed_at DESC, fix_id DESC) = 1)"""

_TWO_VERSIONS = """SELECT 1 AS model, 'd' || doc_id AS doc_id, label FROM mentions
        UNION ALL SELECT 2, 'd' || doc_id, label FROM {documents}
        UNION ALL SELECT 2, 's' || doc_id, label FROM story_mentions"""

COMPARE_MODEL_VERSIONS = statement(
    TRAINING,
    STORIES,
    STORY_MENTIONS,
    POOLED_TOKENS,
    model(_TWO_VERSIONS.format(documents="mentions"), words="pooled_tokens"),
    """grid AS (
        SELECT model, vocabulary, token, label, coalesce(n, 0) AS n
        FROM (SELECT DISTINCT model, vocabulary FROM classes)
        CROSS JOIN (SELECT DISTINCT token FROM counts)
        CROSS JOIN (SELECT DISTINCT label FROM classes)
        LEFT JOIN counts USING (model, token, label))""",
    """evidence AS (
        SELECT model, token, label, n, sum(n) OVER (PARTITION BY model, label) AS own_tokens,
            ln((n + 1) / (own_tokens + vocabulary)) - ln(
                (sum(n) OVER (PARTITION BY model, token) - n + 1)
                / (sum(n) OVER (PARTITION BY model) - own_tokens + vocabulary)) AS evidence
        FROM grid)""",
    """moved AS (
        SELECT label, token, a.n AS old_n, b.n AS new_n, a.evidence AS old_evidence,
            b.evidence AS new_evidence, b.evidence - a.evidence AS evidence_change
        FROM evidence a JOIN evidence b USING (token, label) WHERE a.model < b.model)""",
    """SELECT label, if(evidence_change > 0, 'up', 'down') AS direction, (row_number() OVER (
        PARTITION BY label, direction ORDER BY abs(round(evidence_change, 6)) DESC, token
    ))::INT AS place, * EXCLUDE (label)
    FROM moved WHERE round(evidence_change, 6) <> 0 QUALIFY place <= 50""",
)

_BOTH_RELEASES = (
    TRAINING,
    TEST_TOKENS,
    STORIES,
    STORY_MENTIONS,
    POOLED_TOKENS,
    _CORRECTED_LABELS,
    mentions("corrected_mentions", "train_docs JOIN corrected USING (doc_id)"),
    model(_TWO_VERSIONS.format(documents="corrected_mentions"), words="pooled_tokens"),
    "versions AS (SELECT unnest([1, 2]) AS model)",
    scores("SELECT * FROM versions CROSS JOIN test_tokens"),
)

ROLL_BACK_RELEASE = statement(
    *_BOTH_RELEASES,
    """SELECT doc_id, a.prediction, nullif(b.prediction, a.prediction) AS previous_prediction,
        if(a.prediction = b.prediction, 2, 1) AS model_version, 1 AS version_in_service
    FROM predictions a JOIN predictions b USING (doc_id) WHERE a.model < b.model""",
)

RETRAIN_AND_PROMOTE = statement(
    *_BOTH_RELEASES,
    GRADED,
    """figures AS (
        SELECT model AS model_version,
            (SELECT count(DISTINCT doc_id) FROM examples e WHERE e.model = v.model) AS n_train,
            (SELECT count(DISTINCT token) FROM counts c WHERE c.model = v.model) AS vocabulary,
            (SELECT count(*) FROM graded g WHERE g.model = v.model AND correct) AS n_correct,
            (SELECT count(*) FROM graded g WHERE g.model = v.model) AS n_total
        FROM versions v)""",
    """SELECT *, n_correct / nullif(n_total, 0) AS accuracy,
        row_number() OVER (ORDER BY n_correct DESC, model_version) = 1 AS in_service
    FROM figures""",
)

APPLY_LABEL_FIXES = statement(
    TRAIN_TOKENS,
    _CORRECTED_LABELS,
    mentions("mentions", "train_docs JOIN corrected USING (doc_id)"),
    model(ALL_EXAMPLES),
    word_counts(),
)

RESCORE_AFTER_MODEL_UPDATE = statement(
    TEST_SCORES,
    STORIES,
    STORY_MENTIONS,
    POOLED_TOKENS,
    model(
        """SELECT 0 AS model, 'd' || doc_id AS doc_id, label FROM mentions
        UNION ALL SELECT 0, 's' || doc_id, label FROM story_mentions""",
        words="pooled_tokens",
        name="_updated",
    ),
    scores(ALL_TEST_TOKENS, "_updated"),
    """SELECT doc_id, b.prediction, nullif(a.prediction, b.prediction) AS previous_prediction,
        if(a.prediction = b.prediction, 1, 2) AS model_version
    FROM predictions a JOIN predictions_updated b USING (doc_id)""",
)

BACKFILL_STORY_PREDICTIONS = statement(
    STORY_SCORES,
    """SELECT received_at::DATE AS received_on,
        count(*) FILTER (prediction = 'CCAT') AS n_ccat,
        count(*) FILTER (prediction = 'ECAT') AS n_ecat,
        count(*) FILTER (prediction = 'GCAT') AS n_gcat,
        count(*) FILTER (prediction = 'MCAT') AS n_mcat,
        count(*) FILTER (prediction IS NULL) AS n_skipped
    FROM stories LEFT JOIN predictions USING (doc_id) GROUP BY ALL""",
)
