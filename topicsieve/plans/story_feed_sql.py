"""DuckDB reference queries for the story feed jobs."""

from topicsieve.plans.shared_sql import (
    ALL_EXAMPLES,
    ALL_STORY_TOKENS,
    ALL_TEST_TOKENS,
    POOLED_TOKENS,
    PREDICTIONS,
    STORIES,
    STORY_SCORES,
    TEST_TOKENS,
    TRAINING,
    classes,
    model,
    ranking,
    scores,
    statement,
)

_MARGINS = """margins AS (
    SELECT doc_id AS story_id, prediction, s.label AS runner_up,
        abs(p.log_score - s.log_score) AS margin
    FROM predictions p JOIN scores s USING (doc_id) WHERE s.place = 2)"""

STORY_MARGINS = statement(STORY_SCORES, _MARGINS, "SELECT * FROM margins")

REVIEW_QUEUE = statement(
    STORY_SCORES,
    _MARGINS,
    """SELECT prediction, (row_number() OVER (
            PARTITION BY prediction ORDER BY round(margin, 6), story_id))::INT AS place,
        story_id, runner_up, round(margin, 6) AS margin
    FROM margins ANTI JOIN label_feed USING (story_id) QUALIFY place <= 100""",
)

SHORTLIST_STORY_CLASSES = statement(
    STORY_SCORES,
    TEST_TOKENS,
    scores(ALL_TEST_TOKENS, "_held_out", of_model=""),
    """gaps AS (
        SELECT round(max(log_score)
            - max(log_score) FILTER (list_contains(string_split(labels, ','), label)), 6) AS gap
        FROM scores_held_out JOIN test_labels USING (doc_id)
        GROUP BY doc_id HAVING gap IS NOT NULL)""",
    """allowed AS (
        SELECT coalesce(list(gap ORDER BY gap)[((count(*) + 1) * 98 + 99) // 100], 'inf') AS widest
        FROM gaps)""",
    """listed AS (
        SELECT * FROM scores CROSS JOIN allowed
        QUALIFY round(max(log_score) OVER (PARTITION BY doc_id) - log_score, 6) <= widest)""",
    """SELECT doc_id AS story_id, string_agg(label, ',' ORDER BY place) AS classes,
        count(*)::INT AS n_classes
    FROM listed GROUP BY ALL""",
)

UNSEEN_WORD_RATES = statement(
    STORY_SCORES,
    "marked AS (SELECT *, token NOT IN (SELECT token FROM counts) AS unseen FROM story_tokens)",
    ranking(
        """SELECT model, doc_id, label, any_value(log_prior) + sum(if(unseen, 0,
            ln((coalesce(n, 0) + 1) / (class_tokens + vocabulary)))) AS log_score
        FROM marked CROSS JOIN classes LEFT JOIN counts USING (model, token, label) GROUP BY ALL""",
        name="_known",
    ),
    """SELECT coalesce(source, '') AS source, count(DISTINCT doc_id) AS n_stories,
        count(token) AS n_tokens, count(*) FILTER (unseen) AS n_unseen,
        count(DISTINCT token) FILTER (unseen) AS n_unseen_words, avg(unseen::INT) AS unseen_share,
        count(DISTINCT doc_id) FILTER (a.prediction <> b.prediction) AS n_flipped
    FROM stories LEFT JOIN marked USING (doc_id) LEFT JOIN predictions a USING (doc_id)
    LEFT JOIN predictions_known b USING (doc_id) GROUP BY ALL""",
)

WEEKLY_WORD_DRIFT = statement(
    STORY_SCORES,
    """placed AS (
        SELECT doc_id, prediction, n_tokens,
            date_trunc('week', coalesce(published_at, received_at))::DATE AS week_start
        FROM predictions JOIN stories USING (doc_id))""",
    """weeks AS (
        SELECT week_start, prediction, count(*) AS n_stories, sum(n_tokens)::BIGINT AS n_tokens
        FROM placed GROUP BY ALL)""",
    """seen_now AS (
        SELECT week_start, prediction, token,
            count(*) / sum(count(*)) OVER (PARTITION BY week_start, prediction) AS p
        FROM placed JOIN story_tokens USING (doc_id) GROUP BY week_start, prediction, token)""",
    """seen_before AS (
        SELECT week_start, prediction, token, n / class_tokens AS q
        FROM weeks JOIN counts ON label = prediction JOIN classes USING (label))""",
    """divergences AS (
        SELECT week_start, prediction, (sum(p * log2(2 * p / (p + coalesce(q, 0))))
            + sum(q * log2(2 * q / (coalesce(p, 0) + q)))) / 2 AS divergence
        FROM seen_now FULL JOIN seen_before USING (week_start, prediction, token) GROUP BY ALL)""",
    "SELECT * FROM weeks JOIN divergences USING (week_start, prediction)",
)


def _expectation_maximisation_step(step: int) -> str:
    """Build the CTEs for EM model ``step`` from the previous model's posteriors on the stories."""
    return f"""{scores(ALL_STORY_TOKENS, str(step - 1))},
    shares{step} AS (
        SELECT doc_id, label, odds / sum(odds) OVER (PARTITION BY doc_id) AS share
        FROM scores{step - 1}),
    counts{step} AS MATERIALIZED (
        SELECT 0 AS model, token, label, sum(n) AS n FROM (
            SELECT token, label, n FROM counts0
            UNION ALL SELECT token, label, share FROM shares{step} JOIN story_tokens USING (doc_id))
        GROUP BY ALL),
    class_docs{step} AS (
        SELECT model, label, class_docs + coalesce(sum(share), 0)
        FROM classes0 LEFT JOIN shares{step} USING (label) GROUP BY model, label, class_docs),
    {classes(str(step), f"SELECT * FROM class_docs{step}")}"""


SEMI_SUPERVISED_EM = statement(
    TRAINING,
    STORIES,
    TEST_TOKENS,
    model(ALL_EXAMPLES, name="0"),
    *map(_expectation_maximisation_step, range(1, 6)),
    scores(ALL_TEST_TOKENS, "5"),
    f"{PREDICTIONS}5",
)


def _self_training_step(step: int) -> str:
    """Build the CTEs for all stories pseudo-labelled up to and including round ``step``.

    The model is retrained from scratch on the training data plus earlier rounds' pseudo-labels.
    """
    previous_cte = f"adopted{step - 1}"
    examples_sql = f"""SELECT 0 AS model, 'd' || doc_id AS doc_id, label FROM mentions
        UNION ALL SELECT 0, 's' || doc_id, label FROM {previous_cte}"""
    return f"""{model(examples_sql, "pooled_tokens", str(step))},
    {scores(f"{ALL_STORY_TOKENS} ANTI JOIN {previous_cte} USING (doc_id)", str(step))},
    adopted{step} AS MATERIALIZED (
        SELECT * FROM {previous_cte}
        UNION ALL SELECT p.doc_id, prediction, {step}
        FROM predictions{step} p LEFT JOIN scores{step} s ON s.doc_id = p.doc_id AND s.place = 2
        WHERE s.doc_id IS NULL OR round(p.log_score - s.log_score, 6) >= 5)"""


SELF_TRAINING = statement(
    TRAINING,
    STORIES,
    POOLED_TOKENS,
    "adopted0(doc_id, label, round_no) AS (SELECT 0::BIGINT, '', 0 WHERE false)",
    *map(_self_training_step, range(1, 6)),
    """SELECT doc_id AS story_id, label, round_no
    FROM (SELECT DISTINCT doc_id FROM story_tokens) LEFT JOIN adopted5 USING (doc_id)""",
)
