"""Binary training labels for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull


def normalize_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``.

    Rows with a null id or any other label value are dropped. Conflicting labels resolve to 1.
    """
    label = col("label").try_cast("double")
    valid_labels = labels.where(isnotnull("doc_id") & label.isin(0.0, 1.0))
    return valid_labels.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
