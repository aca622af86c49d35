"""Further design analyses over the semantic layer and the set hierarchy."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from grimoire import rules
from grimoire.functions import release_period, release_period_order
from grimoire.operators.core import dated_sets
from grimoire.operators.joins import attach_single_row
from grimoire.operators.views import complexity_score
from grimoire.session import ensure_checkpoint_dir


def mechanic_period_trend(design: DataFrame, mechanics: DataFrame) -> DataFrame:
    """Share of each period's cards that carry each mechanic (by first-printing period)."""
    period = release_period(F.col("first_printing_year")).alias("release_period")
    in_period = (
        design.select("card_id", period)
        .distinct()
        .groupBy("release_period")
        .agg(F.count(F.lit(1)).alias("cards_in_period"))
    )
    with_mech = (
        mechanics.select("mechanic", "card_id", period)
        .distinct()
        .groupBy("mechanic", "release_period")
        .agg(F.count(F.lit(1)).alias("cards_with_mechanic"))
    )
    joined = with_mech.join(in_period, "release_period", "left")
    return joined.select(
        "mechanic",
        "release_period",
        F.col("cards_with_mechanic").cast("bigint"),
        F.col("cards_in_period").cast("bigint"),
        (F.col("cards_with_mechanic") / F.col("cards_in_period")).alias("share"),
    )


def legal_format_profile(core_cards: DataFrame) -> DataFrame:
    """Card rows per (format, status) exactly as printed, flagged when the format is a paper one."""
    entries = core_cards.select(F.explode("legalities").alias("format", "status"))
    counts = entries.groupBy("format", "status").agg(F.count(F.lit(1)).cast("bigint").alias("card_count"))
    return counts.withColumn("is_paper_format", F.lower(F.col("format")).isin(list(rules.PAPER_FORMATS)))


def approx_mechanic_cards(mechanics: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct cards per mechanic and color category (HyperLogLog++ sketches)."""
    return mechanics.groupBy("mechanic", "color_category").agg(
        F.approx_count_distinct("card_id", rsd=relative_sd).cast("double").alias("estimated_cards")
    )


def approx_text_token_quantiles(design: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of text tokens per release period.

    The sketch is mergeable, so each period is summarized map-side; its rank error is about
    n / accuracy.
    """
    q = F.percentile_approx("text_tokens", [0.5, 0.9, 0.99], accuracy).alias("q")
    per_period = design.groupBy(release_period(F.col("first_printing_year")).alias("release_period")).agg(q)
    return per_period.select(
        "release_period",
        F.col("q")[0].cast("double").alias("p50_tokens"),
        F.col("q")[1].cast("double").alias("p90_tokens"),
        F.col("q")[2].cast("double").alias("p99_tokens"),
    )


def set_hierarchy_roots(set_records: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Root and depth of each set code's parent chain, with cycle detection.

    Pointer jumping: every round each code's pointer moves to its pointer's pointer, so chains of
    length n resolve in about log2(n) rounds of one join each. Codes still unresolved once the
    jump length exceeds the number of codes lie on or lead into a cycle.
    """
    if checkpoint:
        ensure_checkpoint_dir(set_records.sparkSession)
    codes = set_records.select("code").distinct()
    parents = set_records.where(F.col("parentCode").isNotNull()).groupBy("code").agg(
        F.min("parentCode").alias("parent")
    )
    # A parent outside the table ends the chain.
    known = parents.join(codes.withColumnRenamed("code", "parent"), "parent", "left_semi")
    state = codes.join(known, "code", "left").select(
        "code",
        F.coalesce(F.col("parent"), F.col("code")).alias("ptr"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("steps"),
        F.col("parent").isNull().alias("done"),
    )
    n_codes = codes.count()
    jump = 1
    while True:
        if checkpoint:
            state = state.checkpoint(eager=True)
        pending = state.where(~F.col("done")).count()
        if pending == 0 or jump > n_codes:
            break
        nxt = state.select(
            F.col("code").alias("ptr"),
            F.col("ptr").alias("ptr2"),
            F.col("steps").alias("steps2"),
            F.col("done").alias("done2"),
        )
        state = state.join(nxt, "ptr", "left").select(
            "code",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("ptr2")).alias("ptr"),
            F.when(F.col("done"), F.col("steps")).otherwise(F.col("steps") + F.col("steps2")).alias("steps"),
            (F.col("done") | F.col("done2")).alias("done"),
        )
        jump *= 2
    return state.select(
        "code",
        F.when(F.col("done"), F.col("ptr")).alias("root_code"),
        F.when(F.col("done"), F.col("steps")).cast("bigint").alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )


#: Card types in the order in which they name a card's category.
CATEGORY_TYPES = ("creature", "artifact", "enchantment", "instant", "sorcery", "planeswalker", "land")


def complexity_drivers(design: DataFrame) -> DataFrame:
    """How much each card category adds to the rise of mean complexity since the earliest period.

    A category's part in a period is its share of the cards times its distance from the earliest
    period's mean score; its contribution is that part less its part in the earliest period.
    """
    category = F.concat_ws("+", *[F.when(F.col(f"is_{t}"), F.lit(t)) for t in CATEGORY_TYPES])
    year = F.col("first_printing_year")
    groups = design.groupBy(
        release_period(year).alias("release_period"),
        release_period_order(year).alias("period_order"),
        F.coalesce(F.nullif(category, F.lit("")), F.lit("other")).alias("card_category"),
    ).agg(F.count(F.lit(1)).alias("card_count"), F.sum("design_complexity_score").alias("score"))
    periods = groups.groupBy("release_period", "period_order").agg(F.sum("card_count").alias("cards"), F.sum("score").alias("total"))
    first = periods.agg(F.min(F.struct("period_order", "release_period", (F.col("total") / F.col("cards")).alias("mean"))).alias("first"))
    categories = groups.agg(F.collect_set("card_category").alias("categories"))
    grid = attach_single_row(attach_single_row(periods, first), categories).select(
        "release_period", "cards", "first", F.explode("categories").alias("card_category")
    )
    parts = grid.join(groups.drop("period_order"), ["release_period", "card_category"], "left").select(
        "release_period",
        "card_category",
        F.coalesce("card_count", F.lit(0)).cast("bigint").alias("card_count"),
        (F.coalesce("card_count", F.lit(0)) / F.col("cards")).alias("share"),
        (F.col("score") / F.col("card_count")).alias("avg_complexity"),
        F.col("first"),
    )
    part = F.coalesce(F.col("share") * (F.col("avg_complexity") - F.col("first.mean")), F.lit(0.0))
    earliest = F.when(F.col("release_period") == F.col("first.release_period"), part)
    base = F.max(earliest).over(Window.partitionBy("card_category"))
    return parts.withColumn("contribution", part - base).drop("first")


def set_reprint_profile(cards: DataFrame, sets: DataFrame) -> DataFrame:
    """New cards and reprints of every dated set, and the mean complexity of either."""
    printed = cards.select(
        F.explode(F.array_distinct("printings")).alias("set_id"),
        "first_printing_set",
        complexity_score(F.col("text_tokens"), F.col("rulings_count"), 10).alias("score"),
    )
    new = F.coalesce(F.col("set_id") == F.col("first_printing_set"), F.lit(False))
    groups = printed.groupBy("set_id").agg(
        F.count_if(new).alias("new_cards"),
        F.count_if(~new).alias("reprinted_cards"),
        F.avg(F.when(new, F.col("score"))).alias("avg_complexity_new"),
        F.avg(F.when(~new, F.col("score"))).alias("avg_complexity_reprinted"),
    )
    dates = dated_sets(sets).select(F.col("id").alias("set_id"), F.col("set_date").alias("release_date"))
    share = F.col("reprinted_cards") / (F.col("new_cards") + F.col("reprinted_cards"))
    return groups.join(dates, "set_id").select(
        "set_id", "release_date", "new_cards", "reprinted_cards", share.alias("reprint_share"),
        "avg_complexity_new", "avg_complexity_reprinted",
    )


def mechanic_pairs(keywords: DataFrame, cards: DataFrame) -> DataFrame:
    """Pairs of mechanics that share cards, and how much more often than by chance (lift).

    A card's mechanics are gathered first, so pairs are formed within its few distinct ones.
    """
    per_card = keywords.groupBy("card_id").agg(F.sort_array(F.collect_set("keyword")).alias("mechanics"))
    firsts = per_card.select("mechanics", F.posexplode("mechanics").alias("pos", "mechanic_a"))
    pairs = firsts.select("mechanic_a", F.explode(F.expr("slice(mechanics, pos + 2, size(mechanics))")).alias("mechanic_b"))
    both = pairs.groupBy("mechanic_a", "mechanic_b").agg(F.count(F.lit(1)).alias("cards_with_both"))
    for side in ("a", "b"):
        single = keywords.groupBy(F.col("keyword").alias(f"mechanic_{side}")).agg(F.count_distinct("card_id").alias(f"cards_with_{side}"))
        both = both.join(single, f"mechanic_{side}")
    all_cards = cards.agg(F.count_distinct("id").alias("all_cards"))
    lift = F.col("cards_with_both").cast("double") * F.col("all_cards") / (F.col("cards_with_a").cast("double") * F.col("cards_with_b"))
    return attach_single_row(both, all_cards).select(
        "mechanic_a", "mechanic_b", "cards_with_a", "cards_with_b", "cards_with_both", lift.alias("lift")
    )


def _best_eras(years: list[Row], k: int) -> list[list[Row]]:
    """The split of years, in order, into k runs with the least total squared deviation from each run's mean."""
    n = len(years)
    sums = [[0] * 3]
    for year in years:
        sums.append([a + int(year[c]) for a, c in zip(sums[-1], ("cards", "score", "squares"), strict=True)])

    def deviation(start: int, end: int) -> float:
        cards, score, squares = (b - a for a, b in zip(sums[start], sums[end], strict=True))
        return (squares * cards - score * score) / cards

    best = {0: (0.0, [])}
    for era in range(1, k + 1):
        best = {
            end: min((best[start][0] + deviation(start, end), [*best[start][1], start]) for start in best if start < end)
            for end in range(era, n - (k - era) + 1)
        }
    cuts = [*best[n][1], n]
    return [years[a:b] for a, b in zip(cuts, cuts[1:])]


def complexity_eras(design: DataFrame, k: int = 7) -> DataFrame:
    """The k eras of consecutive first-printing years that differ least within themselves in complexity.

    Cards are summed per year; the best of all splits is then found over that one row per year.
    """
    score = F.col("design_complexity_score")
    years = design.where("first_printing_year is not null").groupBy("first_printing_year").agg(
        F.count(F.lit(1)).alias("cards"), F.sum(score).alias("score"), F.sum((score * score).cast("decimal(38,0)")).alias("squares")
    )
    rows = years.orderBy("first_printing_year").collect()
    eras = []
    for number, era in enumerate(_best_eras(rows, min(k, len(rows))) if rows else [], 1):
        cards, total, squares = (sum(int(x[c]) for x in era) for c in ("cards", "score", "squares"))
        eras.append((number, era[0][0], era[-1][0], cards, total / cards, (squares * cards - total * total) / cards))
    return design.sparkSession.createDataFrame(
        eras, "era int, first_year bigint, last_year bigint, card_count bigint, avg_complexity double, deviation double"
    )


def mechanic_sets(keywords: DataFrame, cards: DataFrame, least_cards: int = 50) -> DataFrame:
    """Sets of three or more mechanics that at least `least_cards` cards have, and their lift over chance.

    Frequent sets are grown in parallel from the frequent mechanics, so no card's subsets are listed.
    """
    baskets = keywords.groupBy("card_id").agg(F.collect_set("keyword").alias("items"))
    # Half a card below the minimum, so that rounding the share never asks for one card more.
    share = min(1.0, (least_cards - 0.5) / max(1, baskets.count()))
    frequent = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.where(F.col("freq") >= least_cards)
    all_cards = cards.agg(F.count_distinct("id").alias("all_cards"))
    single = attach_single_row(frequent.where(F.size("items") == 1), all_cards)
    shares = single.select(F.col("items")[0].alias("mechanic"), (F.col("freq") / F.col("all_cards")).alias("share"))
    groups = frequent.where(F.size("items") >= 3).select(F.array_sort("items").alias("mechanics"), F.col("freq").alias("cards_with_all"))
    chance = groups.withColumn("mechanic", F.explode("mechanics")).join(shares, "mechanic")
    chance = chance.groupBy("mechanics", "cards_with_all").agg(F.product("share").alias("chance"))
    lift = F.col("cards_with_all") / F.col("all_cards") / F.col("chance")
    return attach_single_row(chance, all_cards).select(
        "mechanics", F.size("mechanics").alias("mechanic_count"), "cards_with_all", lift.alias("lift")
    )


def color_differentiation_trend(mechanics: DataFrame) -> DataFrame:
    """How far the mechanics of each two colors differ on the mono-colored cards of each release period.

    A mechanic weighs its share of the color's mechanic cards; the distance is what the two mixes don't have in common.
    """
    names = F.array(*[F.when(F.col(f"is_{name}"), F.lit(i)) for i, (name, _, _) in enumerate(rules.COLORS)])
    period = release_period(F.col("first_printing_year")).alias("release_period")
    mono = mechanics.where("color_category = 'Monocolored'").select(period, F.array_max(names).alias("color"), "mechanic", "card_id")
    held = mono.distinct().groupBy("release_period", "color", "mechanic").agg(F.count(F.lit(1)).alias("cards"))
    sizes = mono.groupBy("release_period", "color").agg(F.count_distinct("card_id").alias("size"))
    totals = held.groupBy("release_period", "color").agg(F.sum("cards").alias("total")).join(sizes, ["release_period", "color"])
    weights = held.join(totals, ["release_period", "color"]).withColumn("weight", F.col("cards") / F.col("total"))

    def side(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select("release_period", *[F.col(c).alias(f"{c}_{name}") for c in columns], *(["mechanic"] if "weight" in columns else []))

    pairs = side(totals, "a", "color", "size").join(side(totals, "b", "color", "size"), "release_period").where("color_a < color_b")
    both = side(weights, "a", "color", "weight").join(side(weights, "b", "color", "weight"), ["release_period", "mechanic"])
    common = both.where("color_a < color_b").groupBy("release_period", "color_a", "color_b").agg(
        F.count(F.lit(1)).alias("shared_mechanics"), F.sum(F.least("weight_a", "weight_b")).alias("common")
    )
    labels = F.array(*[F.lit(name.capitalize()) for name, _, _ in rules.COLORS])
    return pairs.join(common, ["release_period", "color_a", "color_b"], "left").select(
        "release_period", labels[F.col("color_a")].alias("color_a"), labels[F.col("color_b")].alias("color_b"),
        F.col("size_a").alias("cards_a"), F.col("size_b").alias("cards_b"),
        F.coalesce("shared_mechanics", F.lit(0)).cast("bigint").alias("shared_mechanics"),
        (1 - F.coalesce("common", F.lit(0.0))).alias("distance"),
    )
