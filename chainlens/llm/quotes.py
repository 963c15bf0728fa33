"""Conversations from messages that quote what they answer.

Lines carry their quote level in leading ``>`` marks; the lines of one level
are a passage. A quoted passage is looked up whole among the messages' own
texts, first together with what that text quotes in turn. Where no text is
equal, as in a shortened quote, the earlier message that holds most of the
quoted lines is the one answered. The lowest level with a match decides.
Following answers to their first message gives the conversation."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.sizing import materialize

SLICES = 64  # time ranges that split a line which very many messages share
_MARKS = r"^[\x20\t]*(?:>[\x20\t]?)+"
_ATTRIBUTION = r"^.*\b(?:wrote|writes):[\x20\t]*$"


def quote_lines(text: Column) -> Column:
    """The lines of a text as (level, body, hash of the normalised body); the
    hash is null for blank lines and for lines that announce a quote."""

    def line(raw: Column) -> Column:
        marks = F.regexp_extract(raw, _MARKS, 0)
        body = F.substring(raw, F.length(marks) + 1, F.length(raw))
        plain = F.trim(F.regexp_replace(F.lower(body), r"\s+", " "))
        counts = (plain != "") & ~body.rlike(_ATTRIBUTION)
        return F.struct((F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))).alias("level"),
                        body.alias("body"), F.when(counts, F.xxhash64(plain)).alias("hash"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), line)


def _once(value: Column) -> Column:
    """``value``, computed once for each row however often it is used."""
    return F.explode_outer(F.array(value))


def _passages(lines: Column) -> Column:
    """Each level that has lines, with their hashes in order."""
    counted = F.filter(lines, lambda x: x["hash"].isNotNull())

    def passage(level: Column) -> Column:
        own = F.filter(counted, lambda x: x["level"] == level)
        return F.struct(level.alias("level"), F.transform(own, lambda x: x["hash"]).alias("hashes"))

    return F.transform(F.array_distinct(F.transform(counted, lambda x: x["level"])), passage)


def _time_slices(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slice``, a range of ``sent`` that follows the data."""
    times = rows.withColumn("at", F.col("sent").cast("double"))
    cuts = sorted(set(times.approxQuantile("at", [i / SLICES for i in range(1, SLICES)], 0.005)))
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    return Bucketizer(splits=splits, inputCol="at", outputCol="slice").transform(times).drop("at")


def _latest_writers(rows: DataFrame) -> DataFrame:
    """The quoted ``rows`` whose ``hash`` an earlier message wrote itself,
    with ``writer``, the latest such message.

    It comes from the row's own time slice or, through one row per slice,
    from those before."""
    rows = _time_slices(rows)
    writer = F.when(F.col("level") == 0, F.struct("sent", "id"))
    by_time = Window.partitionBy("hash", "slice").orderBy("sent", "id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    by_slice = Window.partitionBy("hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("near", F.last(writer, ignorenulls=True).over(by_time)).where("level > 0")
    carried = rows.groupBy("hash", "slice").agg(F.max(writer).alias("last")).select(
        "hash", "slice", F.last("last", ignorenulls=True).over(by_slice).alias("before"))
    return local.join(carried, ["hash", "slice"]).withColumn("writer", F.coalesce("near", "before")).drop(
        "near", "before", "slice").where("writer IS NOT NULL")


def _quoted_whole(passages: DataFrame) -> DataFrame:
    """``id, level, writer`` for the lowest level that is the whole text of an
    earlier message. One that also quotes the next level comes first."""
    whole = F.xxhash64("hashes")
    in_context = F.when(F.col("deeper").isNotNull(), F.xxhash64("hashes", "deeper"))
    keys = passages.select("id", "sent", "level", F.posexplode(F.array(whole, in_context)).alias("context", "hash"))
    found = _latest_writers(materialize(keys.where("hash IS NOT NULL")))
    best = F.max_by(F.struct("level", "writer"), F.struct(-F.col("level"), "context"))
    return found.groupBy("id").agg(best.alias("best")).select("id", "best.*")


def _quoted_in_part(passages: DataFrame, quotes: DataFrame) -> DataFrame:
    """``id, level, writer`` for each of ``quotes``: the earlier message with
    most of its lines; among equals the one with the rarest line, then the
    latest.

    The latest writers of the single lines are tried first. If the best of
    them holds n of k lines, a better message holds one of the k - n rarest,
    so only the writers of those are compared; the most common line of a quote
    is never among them."""
    asked = quotes.select("id", "sent", "level", F.explode(F.array_distinct("hashes")).alias("hash"))
    written = passages.where("level = 0").select("id", "sent", "level", F.explode(F.array_distinct("hashes")).alias("hash"))
    lines = materialize(asked.unionByName(written.join(asked.select("hash").distinct(), "hash", "left_semi")))
    written = lines.where("level = 0")
    rarity = written.groupBy("hash").agg(F.count("*").alias("writers"))
    ranked = materialize(_latest_writers(lines).join(rarity, "hash").groupBy("id", "sent", "level").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("writers", "hash"))), lambda x: x["hash"]).alias("quoted"),
        F.collect_set("writer").alias("latest")))
    held = written.groupBy("id").agg(F.collect_list("hash").alias("held")).withColumnRenamed("id", "writer_id")

    def best(pairs: DataFrame) -> DataFrame:
        shared = pairs.withColumn("writer_id", F.col("writer.id")).join(held, "writer_id").join(
            ranked.select("id", "level", "quoted"), ["id", "level"]).withColumn("shared", F.array_intersect("quoted", "held"))
        rank = F.array_position("quoted", F.get("shared", F.lit(0)))
        score = F.struct(F.size("shared").alias("n"), (-rank).alias("rarest"), "writer")
        return shared.groupBy("id", "level").agg(F.max(score).alias("score"))

    tried = materialize(best(ranked.select("id", "level", F.explode("latest").alias("writer"))))
    rest = ranked.join(tried, ["id", "level"]).select(
        "id", "sent", "level", F.explode(F.slice("quoted", 1, F.size("quoted") - F.col("score.n"))).alias("hash"))
    writers = written.select("hash", F.struct("sent", "id").alias("writer"))
    further = rest.join(writers, "hash").where(F.col("writer") < F.struct("sent", "id")).select("id", "level", "writer").distinct()
    return tried.unionByName(best(further)).groupBy("id", "level").agg(F.max("score").alias("score")).select(
        "id", "level", "score.writer")


def _answered(passages: DataFrame) -> DataFrame:
    """``id, parent``: the message that each message answers."""
    whole = materialize(_quoted_whole(passages))
    open_quotes = passages.where("level > 0").join(whole.select("id", F.col("level").alias("found")), "id", "left").where(
        "found IS NULL OR level < found").drop("found")
    if not open_quotes.isEmpty():
        whole = whole.unionByName(_quoted_in_part(passages, open_quotes))
    return whole.groupBy("id").agg(F.min_by("writer", "level").alias("writer")).select("id", F.col("writer.id").alias("parent"))


def reply_conversations(messages: DataFrame, key: str = "message_id", sent: str = "sent", text: str = "text") -> DataFrame:
    """One row per message: ``key``, ``conversation_id`` (the first message
    that its answers lead to), ``parent_id``, ``depth`` (answers up to that
    first message) and ``own_text``, the text without quotes.

    ``sent`` is a number or timestamp; keys are unique. A null or empty text
    quotes nothing and is not quoted; a message that quotes no earlier one
    begins a conversation; messages without a key or time do so too."""
    parsed = messages.select(messages[key].alias("id"), messages[sent].alias("sent"), _once(quote_lines(messages[text])).alias("lines"))
    own = F.array_join(F.transform(F.filter("lines", lambda x: (x["level"] == 0) & ~x["body"].rlike(_ATTRIBUTION)), lambda x: x["body"]), "\n")
    known = parsed.where("id IS NOT NULL AND sent IS NOT NULL").select("id", "sent", _once(_passages(F.col("lines"))).alias("passages"))
    deeper = F.filter("passages", lambda x: x["level"] == F.col("level") + 1)
    passages = materialize(known.select("id", "sent", "passages", F.inline("passages")).select(
        "id", "sent", "level", "hashes", F.get(deeper, F.lit(0))["hashes"].alias("deeper")))
    answers = materialize(_answered(passages))

    # Each round doubles how far a message sees: parent, grandparent, and so on.
    # Messages that see the first one of their conversation are done.
    moving, done = answers.select("id", F.col("parent").alias("top"), F.lit(1).alias("depth")), None
    while True:
        seen = moving if done is None else moving.unionByName(done)
        above = seen.select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        further = materialize(moving.join(above, "top", "left").select(
            "id", F.coalesce("higher", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("moved")))
        ended = further.where("NOT moved").drop("moved")
        moving, done = further.where("moved").drop("moved"), ended if done is None else done.unionByName(ended)
        if moving.isEmpty():
            break
    linked = done.join(answers, "id")
    return parsed.select("id", F.trim(own).alias("own_text")).join(linked, "id", "left").select(
        F.col("id").alias(key), F.coalesce("top", "id").alias("conversation_id"), F.col("parent").alias("parent_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "own_text")
