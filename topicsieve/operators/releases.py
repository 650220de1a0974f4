"""Release retrained models and compare model versions."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, when

from topicsieve.functions.labels import has_any_class
from topicsieve.functions.scores import round_score
from topicsieve.functions.vectors import map_elementwise, total
from topicsieve.operators.grading import grade, accuracy_aggregates, with_accuracy
from topicsieve.operators.model import (
    Model,
    explode_per_class,
    require_vocabulary,
    train,
)
from topicsieve.operators.ranking import top_k_per_group
from topicsieve.operators.revisions import upsert_predictions
from topicsieve.operators.scoring import predict
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.sources.models import ModelFolderError, load_model, save_model
from topicsieve.sources.store import Store
from topicsieve.sources.tables import create_local_dataframe

RELEASE_METRICS = ("n_train", "vocabulary", "n_correct", "n_total")


class Releases:
    """A directory of versioned models and their evaluation metrics, with one serving version.

    A version is saved and evaluated first. A single manifest then records both the release and the
    serving version, so a failure at any point leaves a complete model serving. All versions remain
    readable.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = Store(spark, root)

    @property
    def latest_version(self) -> int:
        """The latest version number, which equals the number of releases."""
        return len(self._records)

    @property
    def in_service(self) -> int:
        """The version that scoring runs should use; 0 before the first release."""
        return self._store.properties.get("in_service", 0)

    def load(self, version: int | None = None) -> Model:
        """Load the given model version, defaulting to the serving version."""
        version = self.in_service if version is None else version
        if not 1 <= version <= self.latest_version:
            raise ModelFolderError(f"{self._store.root} has no release {version}")
        model_dir = self._records[version - 1]["folder"]
        return load_model(self._store.spark, f"{self._store.root}/{model_dir}")

    def release(
        self,
        corpus: DataFrame,
        classes: Sequence[str],
        tokenizer: Tokenizer,
        test_docs: DataFrame | None = None,
        gold_labels: DataFrame | None = None,
    ) -> None:
        """Train, save and evaluate the next version, and promote it if it beats the serving one.

        Its number of correct predictions is compared with the serving version's recorded result,
        so use the same test set for every release. Without ``test_docs``, evaluation is skipped
        and the version is promoted immediately.
        """

        def evaluate(model: Model) -> tuple[int | None, int | None]:
            if test_docs is None:
                return None, None
            if not model.tally.vocabulary:
                return 0, 0
            return (
                grade(predict(model, test_docs), gold_labels)
                .agg(*accuracy_aggregates())
                .first()
            )

        spark = self._store.spark
        version = self.latest_version + 1
        model_dir = f"model-{version}-{uuid.uuid4().hex}"
        path = f"{self._store.root}/{model_dir}"
        save_model(train(corpus, classes, tokenizer, allow_empty=True), path)
        model = load_model(spark, path)
        n_train = corpus.where(has_any_class("labels", model.classes)).count()
        metrics = dict(
            zip(RELEASE_METRICS, (n_train, model.tally.vocabulary, *evaluate(model)))
        )
        should_promote = version == 1 or test_docs is None
        if not should_promote:
            baseline = self._records[self.in_service - 1]["n_correct"]
            should_promote = metrics["n_correct"] > (
                evaluate(self.load())[0] if baseline is None else baseline
            )
        self._store.commit(
            {},
            releases=[*self._records, metrics | {"folder": model_dir}],
            in_service=version if should_promote else self.in_service,
        )

    def roll_back(self, version: int, docs: DataFrame, predictions_path: str) -> None:
        """Roll back to ``version`` and update the stored predictions for ``docs``.

        The replaced version remains readable. The serving version is switched first, so the
        replaced one is not used for further scoring. If the job fails after the switch, rerunning
        it updates the predictions.

        Raises:
            ValueError: If the version is missing, incomplete or has an empty vocabulary. Nothing
                is changed in that case.
        """
        model = self.load(version)
        require_vocabulary(model.tally)
        if version != self.in_service:
            self._store.commit({}, in_service=version)
        upsert_predictions(model, version, docs, predictions_path)

    def report(self) -> DataFrame:
        """Return one row per ``model_version`` with its size, accuracy and ``in_service`` flag."""
        rows = [
            (version, *map(record.get, RELEASE_METRICS))
            for version, record in enumerate(self._records, 1)
        ]
        schema = ", ".join(
            ["model_version INT", *(f"{name} BIGINT" for name in RELEASE_METRICS)]
        )
        report_df = with_accuracy(
            create_local_dataframe(self._store.spark, rows, schema)
        )
        return report_df.withColumn(
            "in_service", col("model_version") == self.in_service
        )

    @property
    def _records(self) -> list[dict]:
        return self._store.properties.get("releases", [])


def load_serving_model(spark: SparkSession, path: str) -> Model:
    """Load the model at ``path``, or the serving version if ``path`` is a model registry."""
    registry = Releases(spark, path)
    return registry.load() if registry.in_service else load_model(spark, path)


def compare_models(old_model: Model, new_model: Model, k: int = 50) -> DataFrame:
    """Return the ``k`` largest increases and ``k`` largest decreases in word evidence per class.

    A word's evidence for a class is the log ratio of its smoothed rate in that class to its rate in
    all other classes combined. Each model uses its own counts and vocabulary, with a count of 0 for
    missing words.
    """
    classes = sorted(
        {
            model.classes[idx]
            for model in (old_model, new_model)
            for idx in model.trained_slots
        }
    )
    class_vectors, count_dfs = {}, []
    for side, model in (("old", old_model), ("new", new_model)):
        tally = require_vocabulary(model.tally)
        count_exprs = {
            label: f"coalesce({side}[{idx}], 0L)"
            for idx, label in enumerate(model.classes)
        }
        class_tokens = dict(zip(model.classes, tally.occurrences))
        class_vectors[f"{side}_n"] = [count_exprs.get(label, 0) for label in classes]
        class_vectors[f"{side}_evidence"] = map_elementwise(
            "ln(({n} + 1) / ({own} + {v})) - ln(({all_n} - {n} + 1) / ({all} - {own} + {v}))",
            n=class_vectors[f"{side}_n"],
            own=[class_tokens.get(label, 0) for label in classes],
            all_n=total(count_exprs.values()),
            all=sum(tally.occurrences),
            v=tally.vocabulary,
        )
        count_dfs.append(tally.words.select("token", col("counts").alias(side)))
    delta = round_score("evidence_change")
    changed_df = (
        count_dfs[0]
        .join(count_dfs[1], "token", "full")
        .select(
            "token", explode_per_class(classes, range(len(classes)), **class_vectors)
        )
        .withColumn("evidence_change", expr("new_evidence - old_evidence"))
        .where(delta != 0)
        .withColumn("direction", when(delta > 0, "up").otherwise("down"))
    )
    order_by = [F.abs(delta).desc(), asc("token")]
    metric_cols = ["old_n", "new_n", "old_evidence", "new_evidence", "evidence_change"]
    ranked_df = top_k_per_group(
        changed_df, ["label", "direction"], order_by, k, "token"
    )
    return ranked_df.select("label", "direction", "place", "token", *metric_cols)
