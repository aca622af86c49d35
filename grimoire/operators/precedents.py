"""What came before: the printing that each ruling followed, and a search of all rules text.

The search keeps an index of words on disk, so a further search reads only its own words' rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.operators.catalog import latest
from grimoire.operators.core import dated_sets
from grimoire.operators.joins import attach_single_row, lookup_join
from grimoire.operators.scope import card_exclusion_reason
from grimoire.operators.staging import finish_staging, parse_iso_date, raw_keywords
from grimoire.session import run_folder

#: Runs of letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"

#: Rows of the index that one task sorts or sums up.
_TASK_ROWS = 500_000


def ruling_printings(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per ruling of a card in scope with the latest dated printing on or before its date.

    A card's dated printings are gathered once, a short list with its rulings, so no ruling is joined to
    printings; the latest early enough one is the greatest (date, earlier place, code) in it.
    """
    first = F.get(F.col("faces"), F.lit(0))
    current = latest(
        entries, card_exclusion_reason(F.col("faces")).alias("reason"),
        first.getField("rulings").alias("rulings"), first.getField("printings").alias("printings"),
    ).where("reason is null and size(rulings) > 0")
    printed = current.select("card_key", F.posexplode("printings").alias("place", "code"))
    dated = lookup_join(printed, dated_sets(sets), F.col("code") == F.col("id"))
    printing = F.struct(F.col("set_date").alias("date"), (-F.col("place")).alias("order"), "code")
    known = dated.groupBy("card_key").agg(F.collect_list(printing).alias("known"))
    rulings = current.select("card_key", "rulings").join(known, "card_key", "left")
    rows = rulings.select("card_key", "known", F.explode("rulings").alias("ruling"))
    rows = rows.select("card_key", "known", parse_iso_date(F.col("ruling.date")).alias("ruling_date"), F.col("ruling.text").alias("ruling_text"))
    latest_printing = F.array_max(F.filter("known", lambda x: x["date"] <= F.col("ruling_date"))).alias("printing")
    return rows.select("card_key", "ruling_date", "ruling_text", latest_printing).select(
        "card_key", "ruling_date", "ruling_text", F.col("printing.code").alias("printing_set"),
        F.col("printing.date").alias("printing_date"),
        F.date_diff("ruling_date", "printing.date").cast("bigint").alias("days_since_printing"),
    )


def keywords_in_scope(entries: DataFrame) -> DataFrame:
    """The distinct keywords of the core keyword table, found without merging the rest of the cards."""
    first = F.transform(F.slice("faces", 1, 1), lambda f: F.struct(f.getField("keywords").alias("keywords")))
    current = latest(entries, card_exclusion_reason(F.col("faces")).alias("reason"), first.alias("faces"))
    kept = raw_keywords(current.where("reason is null").select("card_key", "faces"))
    return finish_staging("keywords", kept).select("keyword").distinct()


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _word_times(words: Column) -> Column:
    """(word, times) of every distinct word of a sorted list: each word's run ends where the next begins."""
    begins = F.transform(words, lambda word, at: F.when((at == 0) | (word != F.get(words, at - 1)), F.struct(word.alias("word"), at.alias("at"))))
    return F.filter(begins, lambda x: x.isNotNull())


def write_word_index(entries: DataFrame, folder: str) -> None:
    """Index the rules text of all cards in scope at `folder`, replacing an earlier index there.

    words/   word, card_key, times and the card's word count, in order of word, so that a search skips most of it;
    totals/  the number of cards and their mean word count.
    """
    text = F.array_join(F.transform("faces", lambda f: F.coalesce(f.getField("text"), F.lit(""))), "\n")
    current = latest(entries, card_exclusion_reason(F.col("faces")).alias("reason"), F.coalesce(text, F.lit("")).alias("text"))
    listed = current.where("reason is null").select("card_key", F.array_sort(words_of(F.col("text"))).alias("words"))
    written = run_folder(entries.sparkSession, "card-words")
    listed.write.parquet(written)
    cards = entries.sparkSession.read.schema(listed.schema).parquet(written)
    length = F.size("words")
    totals = cards.agg(F.count(F.lit(1)).alias("cards"), F.avg(length).alias("mean_length"))
    totals.write.mode("overwrite").parquet(f"{folder}/totals")
    # Counted within each card: no task has to hold the words of many cards at once.
    runs = cards.select("card_key", length.alias("length"), _word_times(F.col("words")).alias("runs"))
    ends = lambda run, place: F.coalesce(F.get("runs", place + 1).getField("at"), F.col("length"))
    counts = F.transform("runs", lambda run, place: F.struct(run["word"].alias("word"), (ends(run, place) - run["at"]).cast("long").alias("times")))
    counted = runs.select("card_key", "length", F.explode(counts).alias("count")).select("count.word", "card_key", "length", "count.times")
    rows = cards.agg(F.sum(F.size(F.array_distinct("words")))).first()[0] or 0
    # Ranges of word and card: a frequent word spreads over several.
    placed = counted.repartitionByRange(rows // _TASK_ROWS + 1, "word", "card_key").sortWithinPartitions("word")
    placed.write.mode("overwrite").parquet(f"{folder}/words")


def search_rules_text(spark: SparkSession, folder: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """query, rank, card_key and score of the k best cards for every query, from the index at `folder`.

    Scores are BM25 (k1 1.2, b 0.75); scores that agree to 6 decimals rank by card_key. The queries' words, a
    short list, are sent to the index, so a frequent word's rows stay spread over their tasks.
    """
    totals = spark.read.parquet(f"{folder}/totals")
    asked = spark.createDataFrame([(x,) for x in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
    wanted = [r["word"] for r in asked.select("word").distinct().collect()]
    rows = spark.read.parquet(f"{folder}/words").where(F.col("word").isin(wanted))
    held = rows.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    weighed = attach_single_row(held, totals)
    rarity = F.log(1 + (F.col("cards") - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weights = asked.join(weighed.select("word", "held", "mean_length", rarity.alias("rarity")), "word")
    matches = weights.agg(F.sum("held")).first()[0] or 0
    found = rows.select("word", "card_key", "times", "length").join(F.broadcast(weights), "word")
    share = 2.2 * F.col("times") / (F.col("times") + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean_length")))
    # More matches make more tasks, not larger ones.
    scored = found.select("query", "card_key", (F.col("rarity") * share).alias("score")).repartition(matches // _TASK_ROWS + 1, "query", "card_key")
    scores = scored.groupBy("query", "card_key").agg(F.sum("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", 6)), "card_key")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "card_key", "score")
