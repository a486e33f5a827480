"""Classifiers that predict a host's farm or a log line's class when rules and tags don't match.

Each holds out every fifth labelled example as a test set, so accuracy can be computed from its
output.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    spark_partition_id,
    struct,
    transform,
    translate,
    when,
)

from gaugeworks.functions.text import lower_case
from gaugeworks.model import FALLBACK_FARM
from gaugeworks.operators.conversion import OK
from gaugeworks.operators.joins import salted_join
from gaugeworks.operators.ordered import with_preceding_aggregates
from gaugeworks.session import checkpoint

TEST_SPLIT_MODULUS = 5

# Maximum number of hostname tokens in an n-gram feature for farm prediction.
NAME_NGRAM_SIZE = 3

TOKEN_BUCKETS = 2**14

_LEADING_TAG_PATTERN = r"\A *\[[A-Za-z_]*\]"


def suggest_farms(history: DataFrame) -> DataFrame:
    """Suggest a farm for every host, training on the hostnames already labelled by rules.

    The model is a decision list. Each hostname feature predicts the most common farm among the
    training hosts that have it, and each host uses its highest-confidence feature. ``confidence``
    is that feature's precision, with one added to the denominator to penalize rare features.
    """
    hosts = checkpoint(_assign_host_splits(history))
    features = hosts.select(
        "*", posexplode(_extract_hostname_features(col("host"))).alias("place", "clue")
    )
    rules = (
        features.filter(col("host_role") == "train")
        .groupBy("clue", col("known_farm").alias("farm"))
        .count()
        .groupBy("clue")
        .agg(
            F.min(struct(-col("count"), "farm"))["farm"].alias("suggested_farm"),
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
        )
    )
    best_rule = F.max(struct("confidence", -col("place"), "suggested_farm"))
    return (
        salted_join(features, rules, ["clue"], ["host"], "left")
        .groupBy("host", "known_farm", "host_role")
        .agg(
            best_rule["suggested_farm"].alias("suggested_farm"),
            best_rule["confidence"].alias("confidence"),
        )
    )


def predict_message_classes(converted: DataFrame) -> DataFrame:
    """Predict the class of lines with an unknown tag, using naive Bayes on message body tokens.

    The model is trained on successfully converted lines with their tags stripped.
    """
    split = (
        when(col("outcome") != OK, "unlabelled")
        .when(col("message_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    body = regexp_replace("message", _LEADING_TAG_PATTERN, "")
    tokens = array_distinct(
        regexp_extract_all(body, lit(r"\p{L}+|[^\p{L}\s0-9]+ ?\[?"), 0)
    )
    lines = checkpoint(
        converted.filter(col("outcome").isin(OK, "unknown_class")).select(
            "message_id",
            "message_class",
            split.alias("message_role"),
            tokens.alias("tokens"),
        )
    )
    training = lines.filter(col("message_role") == "train")
    if training.isEmpty():
        predicted = lit(None).cast("string")
        confidence = lit(None).cast("double")
    else:
        stages = [
            StringIndexer(
                inputCol="message_class", outputCol="label", handleInvalid="keep"
            ),
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=TOKEN_BUCKETS
            ),
            NaiveBayes(smoothing=0.01),
        ]
        model = Pipeline(stages=stages).fit(training)
        lines = model.transform(lines)
        predicted = lit(model.stages[0].labels)[col("prediction").cast("int")]
        confidence = array_max(vector_to_array(col("probability")))
    return lines.select(
        "message_id",
        "message_class",
        "message_role",
        predicted.alias("predicted_class"),
        confidence.alias("confidence"),
    )


def _assign_host_splits(history: DataFrame) -> DataFrame:
    """Return each host's latest farm and dataset split; labelled hosts are split in name order."""
    is_labelled = coalesce(col("known_farm") != FALLBACK_FARM, lit(False))
    # Checkpoint to keep the range partition boundaries stable, since Spark picks them by sampling.
    hosts = checkpoint(
        history.filter(col("host") != "")
        .groupBy("host", "farm")
        .agg(F.max("sample_id").alias("sample_id"))
        .groupBy("host")
        .agg(max_by("farm", "sample_id").alias("known_farm"))
        .repartitionByRange("host")
        .withColumn("name_range", spark_partition_id())
    )
    ranked_hosts = with_preceding_aggregates(
        hosts.withColumn("is_labelled", is_labelled),
        ["is_labelled"],
        ["host"],
        col("name_range"),
        earlier_hosts=(F.sum, lit(1)),
    )
    split = (
        when(~col("is_labelled"), "unlabelled")
        .when((col("earlier_hosts") + 1) % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return ranked_hosts.select("host", "known_farm", split.alias("host_role"))


def _extract_hostname_features(host: Column) -> Column:
    """Return a hostname's n-grams left to right, then its words, then a shared fallback feature."""
    normalized_host = translate(lower_case(host), "_", "-")
    tokens = F.split(normalized_host, "[-.]")

    def build_ngrams(_token: Column, start: Column) -> Column:
        lengths = range(NAME_NGRAM_SIZE, 0, -1)
        return array([array_join(F.slice(tokens, start + 1, n), "-") for n in lengths])

    words = regexp_extract_all(normalized_host, lit(r"\p{L}+"), 0)
    return array_distinct(
        concat(flatten(transform(tokens, build_ngrams)), words, lit([""]))
    )
