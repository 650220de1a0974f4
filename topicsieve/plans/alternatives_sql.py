"""DuckDB SQL reference queries for the alternative classifiers."""

from topicsieve.plans.classification_sql import PREDICT_DOCUMENTS
from topicsieve.plans.evaluation_sql import PRECISION_RECALL_REPORT
from topicsieve.plans.shared_sql import (
    ACCURACY,
    ALL_EXAMPLES,
    ALL_TEST_TOKENS,
    CLASSES,
    DOCUMENT_FREQUENCIES,
    MODEL,
    PREDICTIONS,
    TEST_TOKENS,
    TRAINING,
    classes,
    model,
    ranking,
    scores,
    statement,
)

_SAME_PRIORS = "SELECT model, label, class_docs FROM classes"
_TEST_BAGS = (
    "test_bags AS (SELECT doc_id, token, count(*) AS tf FROM test_tokens GROUP BY ALL)"
)

PREDICT_WEIGHTED_WORDS = statement(
    MODEL,
    TEST_TOKENS,
    """counts_weighted AS (
        SELECT model, token, label, n * coalesce(weight, 1) AS n FROM counts LEFT JOIN (
            SELECT lower(word) AS token, upper(label) AS label, max(weight) AS weight
            FROM word_weights WHERE isfinite(weight) AND weight > 0 GROUP BY ALL
        ) USING (token, label))""",
    classes("_weighted", _SAME_PRIORS),
    scores(ALL_TEST_TOKENS, "_weighted"),
    f"{PREDICTIONS}_weighted",
)

PREDICT_TFIDF = statement(
    MODEL,
    TEST_TOKENS,
    _TEST_BAGS,
    DOCUMENT_FREQUENCIES,
    """kept AS (
        SELECT token, ln(((SELECT count(*) FROM training_ids) + 1) / (df + 1)) AS idf
        FROM frequencies WHERE df >= 5)""",
    """counts_valued AS (
        SELECT 0 AS model, token, label, sum(ln(1 + tf) * idf) AS n
        FROM train_bags JOIN kept USING (token) JOIN class_members USING (doc_id) GROUP BY ALL)""",
    classes("_valued", _SAME_PRIORS),
    ranking("""SELECT model, doc_id, label, any_value(log_prior) + coalesce(sum(
            ln(1 + tf) * idf * ln((coalesce(n, 0) + 1) / (class_tokens + vocabulary))
        ), 0) AS log_score
        FROM test_bags CROSS JOIN classes_valued LEFT JOIN kept USING (token)
        LEFT JOIN counts_valued USING (model, token, label) GROUP BY ALL"""),
    PREDICTIONS,
)

PREDICT_WITH_SELECTED_WORDS = statement(
    TRAINING,
    TEST_TOKENS,
    DOCUMENT_FREQUENCIES,
    """cells AS (
        SELECT token, label, n_train, holding::DOUBLE AS a, df - a AS b, class_size - a AS c,
            n_train - a - b - c AS d
        FROM class_frequencies)""",
    """selected AS (
        SELECT DISTINCT token FROM cells
        QUALIFY row_number() OVER (PARTITION BY label ORDER BY round(coalesce(
            n_train * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0),
            0), 6) DESC, token) <= 1000)""",
    "selected_tokens AS (SELECT * FROM train_tokens JOIN selected USING (token))",
    model(ALL_EXAMPLES, words="selected_tokens"),
    ranking("""SELECT model, doc_id, label, count(selected.token) AS n_used,
            any_value(log_prior) + sum(if(selected.token IS NULL, 0,
                ln((coalesce(n, 0) + 1) / (class_tokens + vocabulary)))) AS log_score
        FROM test_tokens CROSS JOIN classes LEFT JOIN selected USING (token)
        LEFT JOIN counts USING (model, token, label) GROUP BY ALL"""),
    "SELECT doc_id, prediction, log_score, n_used FROM predictions",
)

_TERMS_TEMPLATE = """{name} AS (
    SELECT doc_id, token FROM {tokens}
    UNION ALL SELECT * FROM (
        SELECT doc_id,
            token || ' ' || lead(token) OVER (PARTITION BY doc_id ORDER BY position) AS pair
        FROM {tokens})
    WHERE pair IS NOT NULL)"""

PREDICT_WITH_WORD_PAIRS = statement(
    TRAINING,
    TEST_TOKENS,
    _TERMS_TEMPLATE.format(name="train_terms", tokens="train_tokens"),
    _TERMS_TEMPLATE.format(name="test_terms", tokens="test_tokens"),
    model(ALL_EXAMPLES, words="train_terms"),
    scores("SELECT 0 AS model, * FROM test_terms"),
    PREDICTIONS,
)

PREDICT_COMPLEMENT = statement(
    MODEL,
    TEST_TOKENS,
    "overall AS (SELECT token, sum(n) AS everywhere FROM counts GROUP BY ALL)",
    ranking(
        """SELECT model, doc_id, label, coalesce(-sum(ln((everywhere - coalesce(n, 0) + 1)
            / ((SELECT sum(n) FROM counts) - class_tokens + vocabulary))), 0) AS log_score
        FROM test_tokens CROSS JOIN classes LEFT JOIN overall USING (token)
        LEFT JOIN counts USING (model, token, label) GROUP BY model, doc_id, label"""
    ),
    PREDICTIONS,
)

PREDICT_BERNOULLI = statement(
    MODEL,
    TEST_TOKENS,
    _TEST_BAGS,
    DOCUMENT_FREQUENCIES,
    """chances AS (
        SELECT token, label, (holding + 1) / (class_size + 2) AS p FROM class_frequencies)""",
    "absences AS (SELECT label, fsum(ln(1 - p)) AS lacks_all FROM chances GROUP BY ALL)",
    ranking("""SELECT model, doc_id, label,
            any_value(log_prior + lacks_all) + coalesce(sum(ln(p) - ln(1 - p)), 0) AS log_score
        FROM test_bags CROSS JOIN classes JOIN absences USING (label)
        LEFT JOIN chances USING (token, label) GROUP BY ALL"""),
    PREDICTIONS,
)

# CTEs for log_odds(doc_id, label, log_odds), training a separate binary model for each class.
_ONE_VS_REST = (
    MODEL,
    TEST_TOKENS,
    DOCUMENT_FREQUENCIES,
    """sides AS (
        SELECT label, doc_id, class_members.doc_id IS NOT NULL AS side
        FROM classes CROSS JOIN training_ids LEFT JOIN class_members USING (doc_id, label))""",
    """side_counts AS (
        SELECT label, side, token, count(*) AS n FROM sides JOIN train_tokens USING (doc_id)
        GROUP BY ALL)""",
    """side_totals AS (
        SELECT label, side, vocabulary,
            (SELECT count(*) FROM sides s WHERE s.label = c.label AND s.side = b.side) AS n_docs,
            (SELECT coalesce(sum(n), 0) FROM side_counts s
             WHERE s.label = c.label AND s.side = b.side) AS n_tokens
        FROM classes c CROSS JOIN (SELECT unnest([true, false]) AS side) b)""",
    """side_scores AS (
        SELECT doc_id, label, side, ln(any_value(n_docs) + 1)
            + sum(ln((coalesce(n, 0) + 1) / (n_tokens + vocabulary))) AS score
        FROM test_tokens CROSS JOIN side_totals LEFT JOIN side_counts USING (label, side, token)
        GROUP BY ALL)""",
    """log_odds AS (
        SELECT doc_id, label, round(sum(if(side, score, -score)), 6) AS log_odds
        FROM side_scores GROUP BY ALL)""",
)

PREDICT_MULTI_LABEL = statement(
    *_ONE_VS_REST, "SELECT *, log_odds > 0 AS assigned FROM log_odds"
)

_DECISIONS = f"""decisions AS (
    SELECT doc_id, label, log_odds, coalesce(log_odds > 0, false) AS given,
        list_contains(string_split(coalesce(labels, ''), ','), label) AS in_gold
    FROM test_labels SEMI JOIN test_tokens USING (doc_id)
    CROSS JOIN (SELECT unnest(list_value{CLASSES}) AS label)
    LEFT JOIN log_odds USING (doc_id, label))"""

MULTI_LABEL_PRECISION_RECALL = statement(
    *_ONE_VS_REST, _DECISIONS, *PRECISION_RECALL_REPORT
)

TUNE_CLASS_THRESHOLDS = statement(
    *_ONE_VS_REST,
    _DECISIONS,
    """parts AS (SELECT *, unnest([NULL, abs(doc_id) % 2]) AS half FROM decisions)""",
    """trials AS (
        SELECT label, a.half, threshold, count(*) FILTER (log_odds >= threshold) AS n_assigned,
            count(*) FILTER (log_odds >= threshold AND in_gold) AS tp,
            count(*) FILTER (in_gold) AS n_due, 2 * tp / (n_assigned + n_due) AS f1
        FROM (SELECT DISTINCT label, half, log_odds AS threshold FROM parts) a
        JOIN parts b USING (label)
        WHERE threshold IS NOT NULL AND a.half IS NOT DISTINCT FROM b.half GROUP BY 1, 2, 3)""",
    """best AS (
        SELECT * FROM trials QUALIFY row_number() OVER (
            PARTITION BY label, half ORDER BY f1 DESC, threshold DESC) = 1)""",
    """held_out AS (
        SELECT d.label, 2 * count(*) FILTER (log_odds >= threshold AND in_gold) / greatest(
            count(*) FILTER (log_odds >= threshold) + count(*) FILTER (in_gold), 1) AS held_out_f1
        FROM decisions d LEFT JOIN best ON best.label = d.label AND half <> abs(doc_id) % 2
        GROUP BY ALL)""",
    """SELECT label, threshold, n_assigned, tp / n_assigned AS precision_rate,
        tp / greatest(n_due, 1) AS recall_rate, f1, held_out_f1
    FROM best JOIN held_out USING (label) WHERE half IS NULL""",
)

COMPARE_CLASSIFIERS = statement(
    f"""choices AS (
        SELECT 'multinomial' AS classifier, * FROM ({PREDICT_DOCUMENTS})
        UNION ALL SELECT 'bernoulli', * FROM ({PREDICT_BERNOULLI})
        UNION ALL SELECT 'complement', * FROM ({PREDICT_COMPLEMENT})
        UNION ALL SELECT 'weighted', * FROM ({PREDICT_WEIGHTED_WORDS}))""",
    """paired AS (
        SELECT classifier,
            list_contains(string_split(coalesce(labels, ''), ','), prediction) AS correct,
            bool_or(correct AND classifier = 'multinomial')
                OVER (PARTITION BY doc_id) AS was_correct
        FROM choices JOIN test_labels USING (doc_id))""",
    f"""SELECT classifier, {ACCURACY}, count(*) FILTER (correct > was_correct) AS n_gained,
        count(*) FILTER (correct < was_correct) AS n_lost,
        (n_gained - n_lost) ** 2 / greatest(n_gained + n_lost, 1) AS chi_square,
        chi_square > 3.841459 AS is_significant
    FROM paired WHERE classifier <> 'multinomial' GROUP BY classifier""",
)

PREDICT_PER_SOURCE = statement(
    TRAINING,
    TEST_TOKENS,
    """large AS (
        SELECT source, row_number() OVER (ORDER BY source) AS model
        FROM train_docs SEMI JOIN mentions USING (doc_id) SEMI JOIN train_tokens USING (doc_id)
        WHERE source IS NOT NULL GROUP BY source HAVING count(*) >= 100)""",
    model(f"""{ALL_EXAMPLES} UNION ALL SELECT model, doc_id, label
        FROM mentions JOIN train_docs USING (doc_id) JOIN large USING (source)"""),
    scores(
        """SELECT coalesce(model, 0) AS model, doc_id, token
        FROM test_tokens JOIN test_docs USING (doc_id) LEFT JOIN large USING (source)"""
    ),
    "SELECT doc_id, prediction, log_score, model > 0 AS own_model FROM predictions",
)
