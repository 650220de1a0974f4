"""DuckDB SQL reference queries for the evaluation jobs."""

from topicsieve.plans.shared_sql import (
    ACCURACY,
    CLASSES,
    GRADED,
    TEST_SCORES,
    statement,
)

EVALUATE_ACCURACY = statement(
    TEST_SCORES,
    GRADED,
    f"SELECT {ACCURACY}, 100 * accuracy AS accuracy_pct FROM graded",
)

GRADE_PREDICTIONS = statement(
    TEST_SCORES,
    GRADED,
    "SELECT doc_id, prediction, gold, correct::INT AS correct FROM graded",
)

CONFUSION_MATRIX = statement(
    TEST_SCORES,
    GRADED,
    f"""cells AS (
        SELECT list_sort(list_distinct([e FOR e IN entries IF e IN {CLASSES}])) AS named,
            prediction, count(*) AS n_docs
        FROM graded GROUP BY ALL)""",
    """SELECT if(len(named) = 0, 'NONE', array_to_string(named, ',')) AS gold_classes, prediction,
        n_docs, n_docs / sum(n_docs) OVER (PARTITION BY named) AS row_share FROM cells""",
)

# Builds the per-class report, plus micro and macro averages, from decisions(label, given, in_gold).
PRECISION_RECALL_REPORT = (
    f"""outcomes AS (
        SELECT label, count(*) FILTER (given AND in_gold) AS tp,
            count(*) FILTER (given AND NOT in_gold) AS fp,
            count(*) FILTER (NOT given AND in_gold) AS fn
        FROM (SELECT unnest(list_value{CLASSES}) AS label) LEFT JOIN decisions USING (label)
        GROUP BY ROLLUP (label))""",
    """rates AS (
        SELECT coalesce(label, 'MICRO') AS label, tp, fp, fn,
            tp / greatest(tp + fp, 1) AS precision_rate, tp / greatest(tp + fn, 1) AS recall_rate,
            2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
        FROM outcomes)""",
    """SELECT * FROM rates UNION ALL
    SELECT 'MACRO', sum(tp)::BIGINT, sum(fp)::BIGINT, sum(fn)::BIGINT,
        avg(precision_rate), avg(recall_rate), avg(f1)
    FROM rates WHERE label <> 'MICRO'""",
)

CLASS_PRECISION_RECALL = statement(
    TEST_SCORES,
    GRADED,
    f"""decisions AS (
        SELECT class AS label, prediction = class AS given, list_contains(entries, class) AS in_gold
        FROM graded CROSS JOIN (SELECT unnest(list_value{CLASSES}) AS class))""",
    *PRECISION_RECALL_REPORT,
)

ACCURACY_BY_SOURCE_AND_LENGTH = statement(
    TEST_SCORES,
    GRADED,
    """banded AS (
        SELECT coalesce(source, '') AS source, correct,
            CASE WHEN n_tokens < 10 THEN '1-9' WHEN n_tokens < 50 THEN '10-49'
                WHEN n_tokens < 200 THEN '50-199' ELSE '200+' END AS length_band
        FROM graded JOIN test_docs USING (doc_id))""",
    """levels AS (
        SELECT 'both' AS grouped_by, source, length_band, correct FROM banded
        UNION ALL SELECT 'source', source, '*', correct FROM banded
        UNION ALL SELECT 'length', '*', length_band, correct FROM banded
        UNION ALL SELECT 'all', '*', '*', correct FROM banded)""",
    f"SELECT grouped_by, source, length_band, {ACCURACY} FROM levels GROUP BY ALL",
)

CLASS_RANKING_QUALITY = statement(
    TEST_SCORES,
    GRADED,
    """leads AS (
        SELECT own.label, doc_id, list_contains(entries, own.label) AS positive,
            round(any_value(own.log_score) - max(other.log_score), 6) AS lead
        FROM scores own JOIN scores other USING (doc_id) JOIN gold USING (doc_id)
        WHERE own.label <> other.label GROUP BY ALL)""",
    """ranked AS (
        SELECT *,
            avg(positive::INT) OVER (PARTITION BY label ORDER BY lead DESC) AS precision_there,
            count(*) FILTER (NOT positive) OVER (PARTITION BY label ORDER BY lead)
            - count(*) FILTER (NOT positive) OVER (PARTITION BY label, lead) / 2 AS beaten
        FROM leads)""",
    """SELECT label, count(*) FILTER (positive) AS n_positive,
        count(*) FILTER (NOT positive) AS n_negative,
        sum(beaten) FILTER (positive) / nullif(n_positive * n_negative, 0) AS roc_auc,
        avg(precision_there) FILTER (positive) AS average_precision
    FROM classes LEFT JOIN ranked USING (label)
    WHERE (SELECT count(*) FROM classes) > 1 GROUP BY label""",
)

CALIBRATION_TABLE = statement(
    TEST_SCORES,
    GRADED,
    """confidences AS (
        SELECT doc_id, correct, round(g.odds / sum(s.odds), 6) AS confidence
        FROM graded g JOIN scores s USING (doc_id) GROUP BY doc_id, correct, g.odds)""",
    """bins AS (
        SELECT
            len([s FOR s IN [0, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99, 0.999] IF s <= confidence]) bin_no,
            count(*) AS n_docs, avg(confidence) AS mean_confidence,
            count(*) FILTER (correct) AS n_correct
        FROM confidences GROUP BY ALL)""",
    """SELECT bin_no::INT AS bin_no, n_docs, mean_confidence, n_correct / n_docs AS accuracy,
        sum(n_docs) OVER upwards / sum(n_docs) OVER () AS coverage,
        sum(n_correct) OVER upwards / sum(n_docs) OVER upwards AS covered_accuracy
    FROM bins WINDOW upwards AS (ORDER BY bin_no DESC)""",
)
