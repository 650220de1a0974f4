"""DuckDB SQL reference queries for the validation and comparison jobs."""

from topicsieve.plans.shared_sql import (
    ACCURACY,
    CLASSES,
    DOCUMENT_FREQUENCIES,
    ACCURACY_COUNTS,
    GRADED,
    IS_NUMBER,
    IS_STOP_WORD,
    MENTIONS,
    MODEL,
    POOLED_TOKENS,
    STORIES,
    STORY_MENTIONS,
    TEST_TOKENS,
    TRAINING,
    model,
    ranking,
    scores,
    statement,
    tokens,
)

_VOCABULARY_SIZE = (
    "(SELECT count(DISTINCT token) FROM counts c WHERE c.model = models.model)"
)

_AGREEMENT = """agreement AS (
    SELECT *, EXISTS (
        SELECT 1 FROM {mentions} m WHERE m.doc_id = p.doc_id AND m.label = p.prediction) AS correct
    FROM predictions p)"""


def _held_out_accuracy(group_alias: str, group_expr: str, groups_query: str) -> str:
    """Build a query that evaluates each group with a model trained on all other groups."""
    return statement(
        TRAINING,
        f"""members AS (
            SELECT doc_id, {group_expr} AS own FROM train_docs SEMI JOIN mentions USING (doc_id))""",
        f"models(model) AS ({groups_query})",
        model("""SELECT model, doc_id, label FROM mentions JOIN members USING (doc_id)
            JOIN models ON model <> own"""),
        scores(
            "SELECT own AS model, doc_id, token FROM members JOIN train_tokens USING (doc_id)"
        ),
        _AGREEMENT.format(mentions="mentions"),
        f"""SELECT model AS {group_alias}, {_VOCABULARY_SIZE} AS vocabulary, {ACCURACY}
        FROM models LEFT JOIN agreement USING (model) GROUP BY model""",
    )


CROSS_VALIDATE = _held_out_accuracy(
    "fold", "((doc_id % 5 + 5) % 5)::INT", "SELECT unnest([0, 1, 2, 3, 4])"
)

LEAVE_SOURCE_OUT_ACCURACY = _held_out_accuracy(
    "source", "coalesce(source, '')", "SELECT DISTINCT own FROM members"
)

LEAVE_ONE_OUT_PREDICTIONS = statement(
    MODEL,
    DOCUMENT_FREQUENCIES,
    """counts_without AS (
        SELECT b.doc_id AS model, token, c.label, n - if(m.label IS NULL, 0, tf) AS n
        FROM train_bags b JOIN counts c USING (token)
        LEFT JOIN class_members m ON m.doc_id = b.doc_id AND m.label = c.label)""",
    """remaining AS (
        SELECT doc_id AS model, label, class_docs - coalesce(named, 0) AS class_docs,
            class_tokens - if(named IS NULL, 0, length) AS class_tokens,
            vocabulary - own_words AS vocabulary
        FROM (
            SELECT doc_id, sum(tf) AS length, count(*) FILTER (df = 1) AS own_words
            FROM train_bags JOIN frequencies USING (token) GROUP BY ALL)
        CROSS JOIN classes
        LEFT JOIN (SELECT *, count(*) named FROM mentions GROUP BY ALL) USING (doc_id, label))""",
    """classes_without AS (
        SELECT *, ln((class_docs + 1) / sum(class_docs + 1) OVER (PARTITION BY model)) AS log_prior
        FROM remaining WHERE class_docs > 0)""",
    scores("SELECT doc_id AS model, * FROM train_tokens", name="_without"),
    "predictions AS (SELECT * FROM predictions_without)",
    _AGREEMENT.format(mentions="mentions"),
    "SELECT doc_id, prediction, log_score, correct AS agrees FROM agreement",
)

DAILY_RETRAIN_BACKTEST = statement(
    TRAINING,
    STORIES,
    STORY_MENTIONS,
    POOLED_TOKENS,
    "models AS (SELECT DISTINCT received_at::DATE AS model FROM stories)",
    """known_then AS (
        SELECT model, story_id, labels
        FROM models JOIN stories s ON s.received_at::DATE < model JOIN label_feed e USING (story_id)
        WHERE e.received_at::DATE < model
        QUALIFY row_number() OVER (
            PARTITION BY model, story_id ORDER BY labelled_at DESC, entry_id DESC) = 1)""",
    f"""added AS (
        SELECT * FROM (
            SELECT model, 's' || story_id AS doc_id,
                unnest(string_split(upper(labels), ',')) AS label
            FROM known_then)
        WHERE label IN {CLASSES})""",
    model(
        """SELECT * FROM added
        UNION ALL SELECT model, 'd' || doc_id, label FROM models CROSS JOIN mentions""",
        words="pooled_tokens",
    ),
    scores(
        """SELECT received_at::DATE AS model, doc_id, token
        FROM stories JOIN story_tokens USING (doc_id) SEMI JOIN story_mentions USING (doc_id)"""
    ),
    _AGREEMENT.format(mentions="story_mentions"),
    """gradable AS (
        SELECT received_at::DATE AS model, coalesce(correct, false) AS correct
        FROM stories SEMI JOIN story_tokens USING (doc_id) SEMI JOIN story_mentions USING (doc_id)
        LEFT JOIN agreement USING (doc_id))""",
    f"""SELECT model AS received_on,
        (SELECT count(DISTINCT doc_id) FROM added WHERE added.model = models.model) AS n_added,
        {_VOCABULARY_SIZE} AS vocabulary, {ACCURACY}
    FROM models LEFT JOIN gradable USING (model) GROUP BY model""",
)

LEARNING_CURVE = statement(
    TRAINING,
    TEST_TOKENS,
    "models AS (SELECT unnest([5, 10, 25, 50, 100]) AS model)",
    model("SELECT * FROM models JOIN mentions ON (doc_id % 100 + 100) % 100 < model"),
    scores("SELECT * FROM models CROSS JOIN test_tokens"),
    GRADED,
    f"""SELECT model AS pct,
        (SELECT count(DISTINCT doc_id) FROM examples e WHERE e.model = models.model) AS n_train,
        {_VOCABULARY_SIZE} AS vocabulary, {ACCURACY}
    FROM models LEFT JOIN graded USING (model) GROUP BY model""",
)

SMOOTHING_SWEEP = statement(
    TRAINING,
    TEST_TOKENS,
    "models AS (SELECT unnest([0.01, 0.1, 0.5, 1, 2, 10])::DOUBLE AS model)",
    model("SELECT * FROM models CROSS JOIN mentions"),
    scores("SELECT * FROM models CROSS JOIN test_tokens", alpha="model"),
    GRADED,
    f"""SELECT model AS alpha, {ACCURACY},
        row_number() OVER (ORDER BY n_correct DESC, model) = 1 AS is_best
    FROM models LEFT JOIN graded USING (model) GROUP BY model""",
)

_TOKEN_FILTER_PREDICATE = (
    f"NOT (drops_stop_words AND {IS_STOP_WORD}) AND NOT (drops_numbers AND {IS_NUMBER})"
)

TOKEN_FILTER_COMPARISON = statement(
    MENTIONS,
    tokens("train_pieces", "train_docs", keep="true"),
    tokens("test_pieces", "test_docs", keep="true"),
    """models(model, drops_stop_words, drops_numbers) AS (
        VALUES (0, true, true), (1, true, false), (2, false, true), (3, false, false))""",
    f"kept AS (SELECT model, doc_id, token FROM models CROSS JOIN train_pieces WHERE {_TOKEN_FILTER_PREDICATE})",
    model("SELECT model, doc_id, label FROM models CROSS JOIN mentions", words="kept"),
    scores(
        f"SELECT model, doc_id, token FROM models CROSS JOIN test_pieces WHERE {_TOKEN_FILTER_PREDICATE}"
    ),
    GRADED,
    "usually_right AS (SELECT doc_id FROM graded WHERE model = 0 AND correct)",
    f"""SELECT drops_stop_words, drops_numbers, {_VOCABULARY_SIZE} AS vocabulary, {ACCURACY_COUNTS},
        count(*) FILTER (correct AND usually_right.doc_id IS NULL) AS n_gained,
        (SELECT count(*) FROM usually_right)
            - count(usually_right.doc_id) FILTER (correct) AS n_lost
    FROM models LEFT JOIN graded USING (model) LEFT JOIN usually_right USING (doc_id)
    GROUP BY model, drops_stop_words, drops_numbers""",
)

VOCABULARY_PRUNING_SWEEP = statement(
    TRAINING,
    TEST_TOKENS,
    DOCUMENT_FREQUENCIES,
    "models AS (SELECT unnest([1, 2, 5, 20]) AS model)",
    "kept AS (SELECT model, token FROM models JOIN frequencies ON df >= model)",
    "kept_tokens AS (SELECT * FROM kept JOIN train_tokens USING (token))",
    model("SELECT * FROM models CROSS JOIN mentions", words="kept_tokens"),
    ranking(
        """SELECT model, doc_id, label, any_value(log_prior) + sum(if(kept.token IS NULL, 0,
            ln((coalesce(n, 0) + 1) / (class_tokens + vocabulary)))) AS log_score
        FROM test_tokens CROSS JOIN classes LEFT JOIN kept USING (model, token)
        LEFT JOIN counts USING (model, token, label) GROUP BY ALL"""
    ),
    GRADED,
    f"""SELECT model AS min_docs, {_VOCABULARY_SIZE} AS vocabulary,
        (SELECT count(*) FROM counts c WHERE c.model = models.model) AS n_counts, {ACCURACY}
    FROM models LEFT JOIN graded USING (model) GROUP BY model""",
)
