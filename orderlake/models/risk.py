"""MLlib models over chat features: cancellation risk and expected first response delay.

Features come from Spark aggregations (partial aggregation, skew-safe joins) and the models
are trained with distributed MLlib estimators; nothing is collected to the driver. The feature
table is written once, as fitting and scoring read it many times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.roles import COURIER, CUSTOMER, sender_role
from orderlake.functions.text import normalize_token
from orderlake.functions.timeparts import epoch_micros
from orderlake.operators.conversations import conversation_summary
from orderlake.operators.skew import join_split_hot
from orderlake.session import stored
from orderlake.sources.files import CHAT_MESSAGES, DELIVERY_ORDERS, read_source

# Final stages that close a chat's outcome; any other final stage means the order is ongoing.
TERMINAL_STAGES = ("DELIVERED", "CANCELLED")
CANCELLED = "CANCELLED"
# Length of the opening window whose messages feed the cancellation model.
OPENING_WINDOW_SECONDS = 15 * 60


def opening_features(gold: DataFrame, messages: DataFrame, window_seconds: int = OPENING_WINDOW_SECONDS) -> DataFrame:
    """Per chat: messages by role within the first ``window_seconds`` after the chat opened."""
    starts = gold.where(F.col("conversation_started_at").isNotNull()).groupBy("order_id").agg(
        F.min("conversation_started_at").alias("started")
    )
    timed = messages.where(F.col("order_id").isNotNull() & F.col("message_sent_time").isNotNull()).select(
        "order_id", "message_sent_time", sender_role().alias("user_type")
    )
    early = join_split_hot(timed, starts, "order_id").where(
        epoch_micros("message_sent_time") <= epoch_micros("started") + F.lit(window_seconds * 1_000_000)
    )
    return early.groupBy("order_id").agg(
        F.count_if(F.col("user_type") == CUSTOMER).alias("early_customer"),
        F.count_if(F.col("user_type") == COURIER).alias("early_courier"),
        F.count(F.lit(1)).alias("early_messages"),
    )


def _chat_frame(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("conversation_started_at").isNotNull()).select(
        "order_id",
        "city_code",
        normalize_token("city_code").alias("city"),
        F.coalesce(F.col("first_message_by"), F.lit("none")).alias("opener"),
        F.hour("conversation_started_at").cast("double").alias("hour"),
        F.dayofweek("conversation_started_at").cast("string").alias("weekday"),
        F.coalesce(F.col("first_response_time_delay_seconds"), F.lit(-1)).cast("double").alias("first_delay"),
        normalize_token("last_message_order_stage").alias("final_stage"),
        F.col("first_response_time_delay_seconds").alias("delay"),
    )


def _categorical(columns: list[str]) -> tuple[list, list[str]]:
    stages, outputs = [], []
    for c in columns:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        outputs.append(f"{c}_vec")
    return stages, outputs


def cancellation_risk(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Train on chats whose final stage is DELIVERED or CANCELLED, then score every chat.

    Features: city, opener role, hour and weekday of the opening, first response delay and
    message counts by role in the opening window. Output per chat: whether its outcome is
    known, the observed label, and the predicted chance of ending CANCELLED.
    """
    gold = stored(conversation_summary(orders, messages))
    chats = _chat_frame(gold).join(opening_features(gold, messages), "order_id", "left").fillna(
        0, ["early_customer", "early_courier", "early_messages"]
    )
    chats = chats.withColumn("known", F.coalesce(F.col("final_stage").isin(*TERMINAL_STAGES), F.lit(False))).withColumn(
        "label", (F.col("final_stage") == CANCELLED).cast("double")
    )
    chats = stored(chats)
    cats, vecs = _categorical(["city", "opener", "weekday"])
    assembler = VectorAssembler(
        inputCols=vecs + ["hour", "first_delay", "early_customer", "early_courier", "early_messages"], outputCol="features"
    )
    model = Pipeline(stages=[*cats, assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(chats.where("known"))
    scored = model.transform(chats)
    return scored.select(
        "order_id",
        "city_code",
        "known",
        F.when(F.col("known"), F.col("label")).alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


def cancellation_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation risk per chat, learned from chats with a known outcome."""
    return cancellation_risk(read_source(spark, source_dir, DELIVERY_ORDERS), read_source(spark, source_dir, CHAT_MESSAGES))


# A chat is flagged when its delay exceeds the expected delay by this factor (on log scale, e^z).
SLOW_FACTOR = 4.0


def response_delay(orders: DataFrame, messages: DataFrame, slow_factor: float = SLOW_FACTOR) -> DataFrame:
    """Expected first response delay from city, hour, weekday and opener role; flags chats
    more than ``slow_factor`` times slower than expected.

    A linear model on ``log1p(delay)`` keeps the long tail of delays from dominating the fit.
    """
    gold = conversation_summary(orders, messages)
    chats = _chat_frame(gold).where(F.col("delay").isNotNull()).withColumn("hour_cat", F.col("hour").cast("int").cast("string"))
    chats = stored(chats.withColumn("target", F.log1p(F.greatest(F.col("delay"), F.lit(0)).cast("double"))))
    cats, vecs = _categorical(["city", "opener", "weekday", "hour_cat"])
    assembler = VectorAssembler(inputCols=vecs, outputCol="features")
    model = Pipeline(stages=[*cats, assembler, LinearRegression(labelCol="target", regParam=0.01)]).fit(chats)
    scored = model.transform(chats).withColumn("expected_delay_seconds", F.expm1("prediction"))
    return scored.select(
        "order_id",
        "city_code",
        F.col("delay").alias("first_response_time_delay_seconds"),
        F.round("expected_delay_seconds", 1).alias("expected_delay_seconds"),
        (F.col("delay") > F.col("expected_delay_seconds") * slow_factor).alias("slow"),
    )


def response_delay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected first response delay per chat and a flag for unusually slow ones."""
    return response_delay(read_source(spark, source_dir, DELIVERY_ORDERS), read_source(spark, source_dir, CHAT_MESSAGES))
