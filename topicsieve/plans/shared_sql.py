"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

These follow the textbook formulas and use none of the library's optimizations: every model is
trained from its own documents, and every token is scored against every class. The helpers build
common table expressions (CTEs), which :func:`statement` assembles into a query.
"""

CLASSES = "('CCAT', 'ECAT', 'GCAT', 'MCAT')"

# Regexes for Unicode whitespace and for a lowercase floating-point literal.
WHITE_SPACE = r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
NUMBER_PATTERN = (
    r"[+-]?((\p{Nd}+(\.\p{Nd}*)?|\.\p{Nd}+)(e[+-]?\p{Nd}+)?|inf|infinity|nan)"
)

IS_NUMBER = f"regexp_full_match(token, '{NUMBER_PATTERN}')"
IS_STOP_WORD = "(token IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL))"
IS_WORD = f"NOT {IS_NUMBER} AND NOT {IS_STOP_WORD}"
ORDER_BY_SCORE_DESC = "round(log_score, 6) DESC, label DESC"
ACCURACY_COUNTS = "count(*) FILTER (correct) AS n_correct, count(correct) AS n_total"
ACCURACY = f"{ACCURACY_COUNTS}, avg(correct::INT) AS accuracy"


def statement(*parts: str) -> str:
    """Assemble a query from CTEs followed by a final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def tokens(name: str, docs: str, keep: str = IS_WORD) -> str:
    """Build the CTE ``name(doc_id, token, position)``: ``docs`` tokenized, filtered by ``keep``."""
    return f"""{name} AS MATERIALIZED (
        SELECT * FROM (
            SELECT doc_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS position
            FROM (
                SELECT doc_id, regexp_split_to_array(lower(text), '{WHITE_SPACE}') AS pieces
                FROM {docs}))
        WHERE token <> '' AND {keep})"""


def mentions(name: str, corpus: str, classes: str = CLASSES) -> str:
    """Build the CTE ``name(doc_id, label)``: one row per label in ``classes``, duplicates kept."""
    return f"""{name} AS MATERIALIZED (
        SELECT * FROM (
            SELECT doc_id, unnest(string_split(upper(labels), ',')) AS label FROM {corpus})
        WHERE label IN {classes})"""


def counts(examples_sql: str, words: str = "train_tokens", name: str = "") -> str:
    """Build the ``examples`` and ``counts(model, token, label, n)`` CTEs.

    ``examples_sql`` must return the columns ``model``, ``doc_id`` and ``label``.
    """
    return f"""examples{name} AS ({examples_sql}),
    counts{name} AS MATERIALIZED (
        SELECT model, token, label, count(*) AS n
        FROM (SELECT DISTINCT * FROM examples{name}) NATURAL JOIN {words} GROUP BY ALL)"""


def classes(name: str = "", class_docs_sql: str | None = None) -> str:
    """Build the ``classes`` CTE of per-class statistics for ``counts``.

    Its columns are ``(model, label, class_docs, class_tokens, vocabulary, log_prior)``.
    """
    class_docs_sql = (
        class_docs_sql
        or f"SELECT model, label, count(*) FROM examples{name} GROUP BY ALL"
    )
    return f"""classes{name} AS MATERIALIZED (
        SELECT model, label, class_docs,
            (SELECT coalesce(sum(n), 0) FROM counts{name} c
             WHERE c.model = d.model AND c.label = d.label) AS class_tokens,
            (SELECT count(DISTINCT token) FROM counts{name} c
             WHERE c.model = d.model) AS vocabulary,
            ln((class_docs + 1) / sum(class_docs + 1) OVER (PARTITION BY model)) AS log_prior
        FROM ({class_docs_sql}) d(model, label, class_docs))"""


def model(examples_sql: str, words: str = "train_tokens", name: str = "") -> str:
    """Build the CTEs that define a model: :func:`counts` followed by :func:`classes`."""
    return f"{counts(examples_sql, words, name)},\n{classes(name)}"


def ranking(scores_sql: str, name: str = "") -> str:
    """Build the CTEs ``scores`` (classes ranked as ``place``) and ``predictions`` (top class)."""
    return f"""scores{name} AS MATERIALIZED (
        SELECT *,
            (row_number() OVER (PARTITION BY model, doc_id ORDER BY {ORDER_BY_SCORE_DESC}))::INT AS place,
            exp(log_score - max(log_score) OVER (PARTITION BY model, doc_id)) AS odds
        FROM ({scores_sql})),
    predictions{name} AS (SELECT *, label AS prediction FROM scores{name} WHERE place = 1)"""


def scores(
    tokens_sql: str, name: str = "", alpha: str = "1", of_model: str | None = None
) -> str:
    """Build the :func:`ranking` CTEs from multinomial Naive Bayes scores.

    ``tokens_sql`` must return the columns ``model``, ``doc_id`` and ``token``.
    """
    of_model = name if of_model is None else of_model
    log_likelihood = (
        f"ln((coalesce(n, 0) + {alpha}) / (class_tokens + {alpha} * vocabulary))"
    )
    return ranking(
        f"""SELECT model, doc_id, label, count(*) AS n_tokens,
            any_value(log_prior) + sum({log_likelihood}) AS log_score
        FROM ({tokens_sql}) JOIN classes{of_model} USING (model)
        LEFT JOIN counts{of_model} USING (model, token, label)
        WHERE vocabulary > 0 GROUP BY ALL""",
        name,
    )


def word_counts(name: str = "") -> str:
    """Build the final ``SELECT`` that returns a model's word counts and class statistics."""
    return f"""SELECT token, label, n, class_docs, class_tokens::BIGINT AS class_tokens, vocabulary
    FROM counts{name} JOIN classes{name} USING (model, label)"""


CORPUS = "train_docs JOIN train_labels USING (doc_id)"
TRAIN_TOKENS = tokens("train_tokens", "train_docs")
TEST_TOKENS = tokens("test_tokens", "test_docs")
MENTIONS = mentions("mentions", CORPUS)
ALL_EXAMPLES = "SELECT 0 AS model, * FROM mentions"
ALL_TEST_TOKENS = "SELECT 0 AS model, * FROM test_tokens"
ALL_STORY_TOKENS = "SELECT 0 AS model, * FROM story_tokens"
TRAINING = f"{TRAIN_TOKENS},\n{MENTIONS}"
MODEL = f"{TRAINING},\n{model(ALL_EXAMPLES)}"
TEST_SCORES = f"{MODEL},\n{TEST_TOKENS},\n{scores(ALL_TEST_TOKENS)}"
PREDICTIONS = "SELECT doc_id, prediction, log_score FROM predictions"

DOCUMENT_FREQUENCIES = """training_ids AS (SELECT DISTINCT doc_id FROM mentions),
    class_members AS (SELECT DISTINCT * FROM mentions),
    class_sizes AS (SELECT label, count(*) AS class_size FROM class_members GROUP BY ALL),
    train_bags AS MATERIALIZED (
        SELECT doc_id, token, count(*) AS tf FROM train_tokens JOIN training_ids USING (doc_id)
        GROUP BY ALL),
    frequencies AS (SELECT token, count(*) AS df FROM train_bags GROUP BY ALL),
    class_frequencies AS (
        SELECT token, label, df, class_size, coalesce(holding, 0) AS holding,
            (SELECT count(*) FROM training_ids) AS n_train
        FROM frequencies CROSS JOIN class_sizes LEFT JOIN (
            SELECT token, label, count(*) AS holding
            FROM train_bags JOIN class_members USING (doc_id) GROUP BY ALL) USING (token, label))"""

GRADED = """gold AS (
        SELECT doc_id, coalesce(labels, '') AS gold, string_split(gold, ',') AS entries
        FROM test_labels),
    graded AS (
        SELECT *, list_contains(entries, prediction) AS correct
        FROM predictions JOIN gold USING (doc_id))"""

STORIES = f"""stories AS (SELECT DISTINCT story_id AS doc_id, * FROM story_feed),
    {tokens("story_tokens", "stories")}"""
STORY_SCORES = f"{MODEL},\n{STORIES},\n{scores(ALL_STORY_TOKENS)}"
STORY_MENTIONS = f"""current_labels AS (
        SELECT story_id AS doc_id, labels FROM label_feed
        QUALIFY row_number() OVER (
            PARTITION BY story_id ORDER BY labelled_at DESC, entry_id DESC) = 1),
    {mentions("story_mentions", "stories JOIN current_labels USING (doc_id)")}"""

# Union of training and story tokens. IDs are prefixed because they can collide across the two.
POOLED_TOKENS = """pooled_tokens AS (
        SELECT 'd' || doc_id AS doc_id, token FROM train_tokens
        UNION ALL SELECT 's' || doc_id, token FROM story_tokens)"""

# Transitive closure: pairs each code with itself and each of its ancestors in topic_codes.
LINEAGE = """lineage(start, code) AS (
    SELECT code, code FROM topic_codes
    UNION SELECT start, parent.code FROM lineage JOIN topic_codes child USING (code)
    JOIN topic_codes parent ON parent.code = child.parent_code)"""
