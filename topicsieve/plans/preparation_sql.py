"""DuckDB reference queries for the input preparation jobs."""

from topicsieve.plans.shared_sql import (
    CLASSES,
    DOCUMENT_FREQUENCIES,
    LINEAGE,
    TEST_TOKENS,
    TRAIN_TOKENS,
    TRAINING,
    WHITE_SPACE,
    statement,
    tokens,
)

TOKENIZE_CORPUS = statement(
    TRAIN_TOKENS,
    """SELECT doc_id,
        (row_number() OVER (PARTITION BY doc_id ORDER BY position) - 1)::INT AS token_no,
        token FROM train_tokens""",
)

STOP_WORD_HITS = statement(
    tokens("pieces", "train_docs", keep="true"),
    """SELECT word, count(token) AS occurrences, count(DISTINCT doc_id) AS n_docs,
        count(token) / nullif((SELECT count(*) FROM pieces), 0) AS corpus_share
    FROM (SELECT DISTINCT lower(word) AS word FROM stop_words WHERE word IS NOT NULL)
    LEFT JOIN pieces ON token = word GROUP BY word""",
)

STOP_WORD_CANDIDATES = statement(
    TRAINING,
    DOCUMENT_FREQUENCIES,
    """SELECT token, a.df AS n_docs, a.df / a.n_train AS doc_share,
        min(a.holding / a.class_size) AS lowest_rate, max(a.holding / a.class_size) AS highest_rate
    FROM class_frequencies a JOIN class_frequencies b USING (token)
    WHERE 50 * a.df >= a.n_train GROUP BY ALL
    HAVING bool_and(2 * a.holding * b.class_size <= 3 * b.holding * a.class_size)""",
)

PARSE_TRAINING_LABELS = statement(
    f"""parsed AS (
        SELECT doc_id, string_split(upper(labels), ',') AS entries,
            [entry FOR entry IN entries IF entry IN {CLASSES}] AS kept FROM train_labels)""",
    """SELECT doc_id, array_to_string(kept, ',') AS classes, list_unique(kept)::INT AS n_classes,
        (len(entries) - len(kept))::INT AS n_dropped FROM parsed WHERE len(kept) > 0""",
)

LABEL_COOCCURRENCE = statement(
    """codes AS (
        SELECT DISTINCT * FROM (
            SELECT doc_id, unnest(string_split(upper(labels), ',')) AS code FROM train_labels)
        WHERE code <> '')""",
    "counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS n FROM codes)",
    """pairs AS (
        SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
        FROM counted a JOIN counted b ON a.doc_id = b.doc_id AND a.code < b.code GROUP BY ALL)""",
    """SELECT *, n_both / (n_a + n_b - n_both) AS jaccard,
        n_both * (SELECT count(DISTINCT doc_id) FROM codes) / (n_a * n_b) AS lift FROM pairs""",
)

AUDIT_INPUTS = statement(
    TRAIN_TOKENS,
    TEST_TOKENS,
    """docs AS (
        SELECT 'train' AS corpus, doc_id, doc_id IN (SELECT doc_id FROM train_tokens) AS has_token
        FROM train_docs
        UNION ALL SELECT 'test', doc_id, doc_id IN (SELECT doc_id FROM test_tokens)
        FROM test_docs)""",
    """lines AS (
        SELECT 'train' AS corpus, * FROM train_labels
        UNION ALL SELECT 'test', * FROM test_labels)""",
    """entries AS (
        SELECT corpus, doc_id, unnest(string_split(coalesce(labels, ''), ',')) AS entry
        FROM lines)""",
    f"""faults AS (
        SELECT corpus, doc_id, 'no_label_row' AS finding
        FROM docs ANTI JOIN lines USING (corpus, doc_id)
        UNION SELECT corpus, doc_id, 'no_tokens' FROM docs WHERE NOT has_token
        UNION SELECT corpus, doc_id, 'no_document' FROM lines ANTI JOIN docs USING (corpus, doc_id)
        UNION SELECT corpus, doc_id, 'no_class' FROM entries
        GROUP BY ALL HAVING NOT bool_or(upper(entry) IN {CLASSES})
        UNION SELECT corpus, doc_id, 'repeated_class' FROM entries WHERE upper(entry) IN {CLASSES}
        GROUP BY corpus, doc_id, upper(entry) HAVING count(*) > 1
        UNION SELECT corpus, doc_id, 'class_in_other_case' FROM entries
        WHERE entry NOT IN {CLASSES} AND upper(entry) IN {CLASSES}
        UNION SELECT corpus, doc_id, 'class_with_spaces' FROM entries
        WHERE upper(entry) NOT IN {CLASSES} AND trim(upper(entry), ' ') IN {CLASSES})""",
    """SELECT corpus, finding, count(doc_id) AS n_rows
    FROM (SELECT unnest(['train', 'test']) AS corpus) CROSS JOIN (
        SELECT unnest(['no_label_row', 'no_tokens', 'no_document', 'no_class', 'repeated_class',
            'class_in_other_case', 'class_with_spaces']) AS finding)
    LEFT JOIN faults USING (corpus, finding) GROUP BY ALL""",
)

MEND_LABEL_LINES = statement(
    LINEAGE,
    """lines AS (
        SELECT 'train' AS corpus, *, string_split(upper(labels), ',') AS as_read FROM train_labels
        UNION ALL SELECT 'test', *, string_split(labels, ',') FROM test_labels)""",
    f"""entries AS (
        SELECT DISTINCT corpus, doc_id,
            regexp_replace(piece, '^{WHITE_SPACE}|{WHITE_SPACE}$', '', 'g') AS entry
        FROM (SELECT *, unnest(regexp_split_to_array(upper(labels), '[,;]')) AS piece FROM lines)
        WHERE entry <> '')""",
    f"""codes AS (
        SELECT corpus, doc_id, code AS entry FROM entries JOIN lineage ON entry = start
        UNION SELECT * FROM entries WHERE entry IN {CLASSES})""",
    """paired AS (
        SELECT corpus, doc_id, codes.entry AS code, entries.entry AS given
        FROM codes FULL JOIN entries USING (corpus, doc_id, entry))""",
    f"""SELECT corpus, doc_id, coalesce(string_agg(code, ',' ORDER BY code), '') AS labels,
        (count(code) FILTER (given IS NULL))::INT AS n_added,
        (count(given) FILTER (code IS NULL))::INT AS n_unknown,
        count(*) FILTER (code IN {CLASSES} AND NOT list_contains(as_read, code)) > 0 AS gained_class
    FROM lines LEFT JOIN paired USING (corpus, doc_id) GROUP BY corpus, doc_id""",
)
