"""Monthly runs against stored history: which months to build, backfills, the jobs and store upkeep.

Stored history is either the index table of earlier runs (``mart, dm_currency,
part_date, customer_id, loyal_months_nr, written_at``) or a ``MartStore``.
Choosing months looks only at month labels, at most one per month within
reach of the run, so that small answer is brought to the driver and turned
into literal month bounds; the purchase scan then reads only the months it
builds, once, and one aggregate grouped by month builds all of them.

Currency run for month M: M, plus M-1 and M-2 when not stored and not before
the first month.

Loyalty run for month M at level L: the seed is the newest stored month among
M-1 .. M-(L-1) (none at L = 1); the run builds every month after the seed up
to M (without a seed, from M-(L-1) or the first month); month M-k is flagged
against level L-k, and streaks continue the seed's stored streaks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet import FIRST_MONTH
from martlet.functions import columns as C
from martlet.functions.months import add_months, month_end, month_end_col
from martlet.operators import aggregate as A
from martlet.operators.joins import join_articles, join_customers, join_previous_month
from martlet.operators.streaks import streak_step, streak_window
from martlet.plans import marts as M
from martlet.sources import tables as T
from martlet.sources.paths import fresh_folder, shared_folder
from martlet.sources.store import LOYALTY_STORE_SCHEMA, MartStore



# --- choosing months -------------------------------------------------------------------------------


def currency_build_months(stored: set[dt.date], month, first_month=FIRST_MONTH) -> list[dt.date]:
    """Months a currency run builds, oldest first."""
    m, first = month_end(month), month_end(first_month)
    earlier = [add_months(m, -k) for k in (2, 1)]
    return [d for d in earlier if d >= first and d not in stored] + [m]


@dataclass(frozen=True)
class LoyaltyPlan:
    """Months a loyalty run builds (oldest first) with their levels, and the seed month.

    A month before the first one builds nothing.
    """

    months: list[dt.date]
    levels: list[int]
    seed: dt.date | None

    @property
    def first(self) -> dt.date:
        return self.months[0]

    @property
    def last(self) -> dt.date:
        return self.months[-1]


def loyalty_build_plan(stored: set[dt.date], month, level: int, first_month=FIRST_MONTH) -> LoyaltyPlan:
    level = M.check_level(level)
    m, first = month_end(month), month_end(first_month)
    seed = None
    for k in range(1, level):
        d = add_months(m, -k)
        if d < first:
            break
        if d in stored:
            seed = d
            break
    if seed is not None:
        oldest = add_months(seed, 1)
    else:
        oldest = max(add_months(m, -(level - 1)), first)
    months, d = [], oldest
    while d <= m:
        months.append(d)
        d = add_months(d, 1)
    levels = [level - (len(months) - 1 - i) for i in range(len(months))]
    return LoyaltyPlan(months, levels, seed)


def index_months(stored: DataFrame, mart: str | None, currency: str, first, last) -> set[dt.date]:
    """Month labels present in an index table for one mart and currency within ``first .. last``."""
    lo, hi = month_end(first), month_end(last)
    if lo > hi:
        return set()
    rows = stored.where(F.col("dm_currency") == currency.upper())
    if mart is not None:
        rows = rows.where(F.col("mart") == mart)
    rows = rows.where(F.col("part_date").between(F.lit(lo), F.lit(hi))).select("part_date").distinct().collect()
    return {r.part_date for r in rows}


def stored_currency_months(mart_store: DataFrame, month, currency: str) -> set[dt.date]:
    m = month_end(month)
    return index_months(mart_store, "currency", currency, add_months(m, -2), add_months(m, -1))


def stored_loyalty_months(mart_store: DataFrame, month, currency: str, level: int) -> set[dt.date]:
    m = month_end(month)
    return index_months(mart_store, "loyalty", currency, add_months(m, -(max(level, 1) - 1)), add_months(m, -1))


# --- building rows -------------------------------------------------------------------------------


def currency_mart_for_months(
    purchases: DataFrame, articles: DataFrame, members: DataFrame, months, currency: str
) -> DataFrame:
    """Currency mart rows of the given months in one currency, from one scan."""
    cur = currency.upper()
    rows = M.priced_rows(T.months_in(purchases, months), articles, cur)
    return (
        join_customers(A.customer_month_aggregate(rows), T.member_dimension(members))
        .withColumn("dm_currency", F.lit(cur))
        .select(*M.CURRENCY_MART_COLUMNS)
    )


def measures_for_pairs(
    purchases: DataFrame, articles: DataFrame, pairs: list[tuple[str, dt.date]], *, favourite_group: bool = False
) -> DataFrame:
    """Mart measures per customer for several ``(currency, month)`` pairs, at least one, from one scan.

    Each purchase row is paired with the currencies asked for its month (a
    literal map from month to currencies), then one aggregate keyed by
    ``(dm_currency, part_date, customer_id)`` builds them all.
    """
    by_month: dict[dt.date, list[str]] = {}
    for cur, m in pairs:
        by_month.setdefault(month_end(m), []).append(cur.upper())
    targets = F.create_map(
        *[x for m, curs in sorted(by_month.items()) for x in (F.lit(m), F.array(*[F.lit(c) for c in sorted(set(curs))]))]
    )
    typed = A.label_month(T.typed_purchases(T.months_in(purchases, by_month)))
    currencies = sorted({c for asked in by_month.values() for c in asked})
    typed = typed.withColumn("prices", C.priced_in(currencies, F.element_at(targets, F.col("part_date"))))
    typed = typed.drop("price", "currency", "current_exchange_rate")
    rows = join_articles(typed, T.article_dimension(articles)).select("*", F.inline("prices")).drop("prices")
    measures = [A.transaction_amount(), A.most_exp_article_id(), A.number_of_articles(), A.number_of_product_groups()]
    if favourite_group:
        measures.append(A.most_freq_product_group_name())
    return rows.groupBy("dm_currency", *A.KEYS).agg(*measures)


def currency_marts_for_pairs(
    purchases: DataFrame, articles: DataFrame, members: DataFrame, pairs: list[tuple[str, dt.date]]
) -> DataFrame:
    """Currency mart rows for several ``(currency, month)`` pairs from one scan."""
    if not pairs:
        return purchases.sparkSession.createDataFrame([], M.CURRENCY_MART_SCHEMA)
    per_customer = measures_for_pairs(purchases, articles, pairs)
    return join_customers(per_customer, T.member_dimension(members)).select(*M.CURRENCY_MART_COLUMNS)


def loyalty_marts_for_pairs(
    purchases: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    pairs: list[tuple[str, dt.date]],
    level: int,
    first_month=FIRST_MONTH,
) -> DataFrame:
    """Loyalty mart rows for several ``(currency, month)`` pairs with true streaks from ``first_month`` on.

    Only the asked months are priced and aggregated; the streaks read two
    columns of the months before them.
    """
    pairs = [(cur, m) for cur, m in pairs if m >= month_end(first_month)]
    if not pairs:
        return purchases.sparkSession.createDataFrame([], LOYALTY_STORE_SCHEMA).select(*M.LOYALTY_MART_COLUMNS)
    purchases, members = M.with_short_ids(purchases), M.with_short_ids(members)
    per_customer = measures_for_pairs(purchases, articles, pairs, favourite_group=True)
    history = T.months_filter(purchases, first_month, max(m for _, m in pairs))
    rows = per_customer.join(streak_window(M.customer_months(history)), A.KEYS)
    return M.with_long_ids(M.loyalty_columns(rows, members, M.check_level(level), F.col("dm_currency")))


def backfill_currency_mart(
    purchases: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    stored: set[dt.date],
    month,
    currency: str,
    first_month=FIRST_MONTH,
) -> DataFrame:
    """Rows of every month a currency run builds, given the stored month labels."""
    months = currency_build_months(stored, month, first_month)
    return currency_mart_for_months(purchases, articles, members, months, currency)


def backfill_loyalty_mart(
    purchases: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    plan: LoyaltyPlan,
    seed_rows: DataFrame | None,
    currency: str,
) -> DataFrame:
    """Rows of every month of a loyalty plan; ``seed_rows`` are the seed month's stored streaks."""
    if not plan.months:
        return purchases.sparkSession.createDataFrame([], LOYALTY_STORE_SCHEMA).select(*M.LOYALTY_MART_COLUMNS)
    return M.loyalty_months(
        purchases,
        articles,
        members,
        plan.first,
        plan.last,
        currency,
        plan.levels[-1],
        seed=seed_rows if plan.seed is not None else None,
    )


def index_streaks(mart_store: DataFrame, currency: str, part_date) -> DataFrame:
    """``customer_id, loyal_months_nr`` stored in the index for one loyalty month and currency."""
    return mart_store.where(
        (F.col("mart") == "loyalty")
        & (F.col("dm_currency") == currency.upper())
        & (F.col("part_date") == F.lit(month_end(part_date)))
    ).select("customer_id", "loyal_months_nr")


def stored_month_index(mart_store: DataFrame) -> DataFrame:
    """Per stored ``(mart, dm_currency, part_date)``: number of rows and latest write time."""
    return mart_store.groupBy("mart", "dm_currency", "part_date").agg(
        F.count(F.lit(1)).alias("customers"), F.max("written_at").alias("written_at")
    )


def all_months(mart_store: DataFrame) -> list[dt.date]:
    """The different month labels of an index, in order."""
    return sorted(r.part_date for r in mart_store.select("part_date").distinct().collect())


def stale_stored_months(mart_store: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per stored month: purchases of that month loaded after the month was written.

    The index has one row per mart, currency and month, a size bounded by the
    calendar, and is broadcast to the purchase rows, which are counted without a
    shuffle of their own.  Its months become literal bounds of the scan.
    """
    keys = ["mart", "dm_currency", "part_date"]
    index = F.broadcast(stored_month_index(mart_store).select(*keys, "written_at"))
    loads = T.months_in(purchases, all_months(mart_store)).select(month_end_col(C.parse_day(F.col("t_dat"))).alias("part_date"), "loaded_at")
    late = (
        loads.join(index, "part_date")
        .where(F.col("loaded_at") > F.col("written_at"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return index.join(late, keys, "left").select(
        *keys, "written_at", F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows")
    )


def stored_month_drift(mart_store: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per stored month: stored customers, today's buyers, and the customers only one side has.

    A stored month goes out of date when purchases are loaded late, corrected
    or removed; comparing its customer ids with the buyers the purchases give
    today shows by how much.  Today's buyers are read only for the stored months
    (literal month bounds) as distinct ``(month, customer)`` pairs; each store
    entry of a month is compared with them by one full outer join on
    ``(mart, dm_currency, part_date, customer_id)``.
    """
    keys = ["mart", "dm_currency", "part_date"]
    stored = mart_store.select(*keys, "customer_id").distinct().withColumn("_stored", F.lit(True))
    entries = F.broadcast(mart_store.select(*keys).distinct())
    bought = T.months_in(purchases, all_months(mart_store))
    buyers = M.customer_months(bought).join(entries, "part_date").withColumn("_current", F.lit(True))
    both = stored.join(buyers, keys + ["customer_id"], "full_outer")
    return both.groupBy(*keys).agg(
        F.count("_stored").alias("stored_customers"),
        F.count("_current").alias("current_customers"),
        F.count(F.when(F.col("_current").isNull(), 1)).alias("only_stored"),
        F.count(F.when(F.col("_stored").isNull(), 1)).alias("only_current"),
    )


def stale_currency_pairs(mart_store: DataFrame, purchases: DataFrame) -> list[tuple[str, dt.date]]:
    """``(currency, month)`` of stored currency months that late purchases made stale."""
    stale = stale_stored_months(mart_store.where(F.col("mart") == "currency"), purchases).where(
        F.col("late_rows") > 0
    )
    return sorted((r.dm_currency, r.part_date) for r in stale.select("dm_currency", "part_date").collect())


def currency_store_refresh(
    mart_store: DataFrame, purchases: DataFrame, articles: DataFrame, members: DataFrame
) -> DataFrame:
    """The currency store after rebuilding every stale month: ``dm_currency, part_date, customer_id, refreshed``."""
    pairs = stale_currency_pairs(mart_store, purchases)
    spark = mart_store.sparkSession
    stale_keys = spark.createDataFrame(pairs, "dm_currency string, part_date date")
    kept = (
        mart_store.where(F.col("mart") == "currency")
        .join(F.broadcast(stale_keys), ["dm_currency", "part_date"], "left_anti")
        .select("dm_currency", "part_date", "customer_id", F.lit(False).alias("refreshed"))
    )
    rebuilt = currency_marts_for_pairs(purchases, articles, members, pairs).select(
        "dm_currency", "part_date", "customer_id", F.lit(True).alias("refreshed")
    )
    return kept.unionByName(rebuilt)


def outdated_loyalty_pairs(mart_store: DataFrame, purchases: DataFrame) -> list[tuple[str, dt.date]]:
    """``(currency, month)`` of stored loyalty months from the first stale one of their currency on.

    Later months count as outdated because their streaks build on the stale one.
    """
    index = stale_stored_months(mart_store.where(F.col("mart") == "loyalty"), purchases).collect()
    first: dict[str, dt.date] = {}
    for r in index:
        if r.late_rows:
            first[r.dm_currency] = min(r.part_date, first.get(r.dm_currency, r.part_date))
    return sorted((r.dm_currency, r.part_date) for r in index if r.dm_currency in first and r.part_date >= first[r.dm_currency])


def loyalty_store_refresh(
    mart_store: DataFrame, purchases: DataFrame, articles: DataFrame, members: DataFrame, level: int
) -> DataFrame:
    """The loyalty store after rebuilding stale months and all later ones of their currency.

    Months that stay keep what the index knows of them, customers and streaks.
    """
    pairs = outdated_loyalty_pairs(mart_store, purchases)
    replaced = mart_store.sparkSession.createDataFrame(pairs, "dm_currency string, part_date date")
    kept = mart_store.where(F.col("mart") == "loyalty").join(F.broadcast(replaced), ["dm_currency", "part_date"], "left_anti")
    rebuilt = loyalty_marts_for_pairs(purchases, articles, members, pairs, level)
    columns = [(F.col(f.name) if f.name in kept.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in rebuilt.schema]
    return kept.select(*columns, F.lit(False).alias("refreshed")).union(rebuilt.withColumn("refreshed", F.lit(True)))


# --- jobs that write the store -------------------------------------------------------------------


def built_once(rows: DataFrame) -> DataFrame:
    """Mart rows written to the shared folder by month and read back."""
    path = fresh_folder(rows.sparkSession, "built-months")
    rows.write.partitionBy("dm_currency", "part_date").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_in_order(store: MartStore, rows: DataFrame, months: list[tuple[str, dt.date]]) -> None:
    """Replace ``(currency, month)`` partitions one by one, oldest first.

    The rows are built once and kept in the shared folder meanwhile.  A run that
    stops leaves whole months, and none later than one it did not write.
    """
    replace_months(store, built_once(rows), months)


def replace_months(store: MartStore, built: DataFrame, months: list[tuple[str, dt.date]]) -> None:
    for currency, month in sorted(months, key=lambda m: (m[1], m[0])):
        replace_month(store, built, currency, month)


def run_currency_mart_job(
    purchases: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    store: MartStore,
    month,
    currency: str,
    first_month=FIRST_MONTH,
) -> DataFrame:
    """Build the target month and the unstored of the two before it, write each as its own partition.

    Returns the rows written, read back from the store.  Rerunning after an
    interruption skips the months already written.
    """
    m, cur = month_end(month), currency.upper()
    stored = store.stored_months(cur, add_months(m, -2), add_months(m, -1))
    months = currency_build_months(stored, m, first_month)
    write_in_order(store, currency_mart_for_months(purchases, articles, members, months, cur), [(cur, d) for d in months])
    return read_months(store, cur, months, M.CURRENCY_MART_COLUMNS)


def run_loyalty_mart_job(
    purchases: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    store: MartStore,
    month,
    currency: str,
    level: int,
    first_month=FIRST_MONTH,
) -> DataFrame:
    """Backfill back to the newest stored month, seed streaks from it, write every built month.

    The seed month's streaks are checkpointed into the shared checkpoint folder
    before the write, so the write never reads the partitions it replaces.
    Returns the rows written, read back from the store.
    """
    level = M.check_level(level)
    m, cur = month_end(month), currency.upper()
    stored = store.stored_months(cur, add_months(m, -(level - 1)), add_months(m, -1)) if level > 1 else set()
    plan = loyalty_build_plan(stored, m, level, first_month)
    seed_rows = None
    if plan.seed is not None:
        shared_folder(store.spark)
        seed_rows = store.month(cur, plan.seed).select("customer_id", "loyal_months_nr").checkpoint()
    rows = backfill_loyalty_mart(purchases, articles, members, plan, seed_rows, cur)
    write_in_order(store, rows, [(cur, d) for d in plan.months])
    return read_months(store, cur, plan.months, M.LOYALTY_MART_COLUMNS)


def refresh_currency_store(
    purchases: DataFrame, articles: DataFrame, members: DataFrame, store: MartStore
) -> list[tuple[str, dt.date]]:
    """Rebuild every stored currency month that purchases loaded after its write have made stale.

    Each stale month is replaced as a whole partition; every other month is
    left untouched.  Returns the ``(currency, month)`` pairs rebuilt.
    """
    index = store.month_index().select(F.lit("currency").alias("mart"), "dm_currency", "part_date", "written_at")
    pairs = stale_currency_pairs(index, purchases)
    if pairs:
        write_in_order(store, currency_marts_for_pairs(purchases, articles, members, pairs), pairs)
    return pairs


def refresh_loyalty_store(
    purchases: DataFrame, articles: DataFrame, members: DataFrame, store: MartStore, level: int
) -> list[tuple[str, dt.date]]:
    """Rebuild stored loyalty months made stale by late purchases, and all later ones of their currency.

    Returns the ``(currency, month)`` pairs rebuilt; other months are left untouched.
    """
    index = store.month_index().select(F.lit("loyalty").alias("mart"), "dm_currency", "part_date", "written_at")
    pairs = outdated_loyalty_pairs(index, purchases)
    if pairs:
        write_in_order(store, loyalty_marts_for_pairs(purchases, articles, members, pairs, level), pairs)
    return pairs


def read_months(store: MartStore, currency: str, months, columns) -> DataFrame:
    labels = [F.lit(d) for d in months]
    return (
        store.read()
        .where((F.col("dm_currency") == currency.upper()) & F.col("part_date").isin(*labels))
        .select(*columns)
    )


def replace_month(store: MartStore, rows: DataFrame, currency: str, month) -> None:
    """Write one month's rows over what is stored for it, also if there are none; other months stay as they are."""
    own = (F.col("dm_currency") == currency.upper()) & (F.col("part_date") == F.lit(month_end(month)))
    store.write_month(rows.where(own), currency, month)


# --- the runs over one data folder ---------------------------------------------------------------


def currency_build_plan_from_tables(
    spark: SparkSession, root: str, month="2019-08-31", currency="USD"
) -> DataFrame:
    stored = stored_currency_months(T.Tables(spark, root).mart_store, month, currency)
    months = currency_build_months(stored, month)
    return spark.createDataFrame([(d,) for d in months], "part_date date")


def loyalty_build_plan_from_tables(
    spark: SparkSession, root: str, month="2019-09-30", currency="USD", level=4
) -> DataFrame:
    stored = stored_loyalty_months(T.Tables(spark, root).mart_store, month, currency, level)
    plan = loyalty_build_plan(stored, month, level)
    rows = [(d, lv, plan.seed) for d, lv in zip(plan.months, plan.levels)]
    return spark.createDataFrame(rows, "part_date date, level int, seed_part_date date")


def backfill_currency_mart_from_tables(
    spark: SparkSession, root: str, month="2019-08-31", currency="USD"
) -> DataFrame:
    t = T.Tables(spark, root)
    stored = stored_currency_months(t.mart_store, month, currency)
    return backfill_currency_mart(t.purchases, t.articles, t.members, stored, month, currency)


def backfill_loyalty_mart_from_tables(
    spark: SparkSession, root: str, month="2019-09-30", currency="USD", level=4
) -> DataFrame:
    t = T.Tables(spark, root)
    stored = stored_loyalty_months(t.mart_store, month, currency, level)
    plan = loyalty_build_plan(stored, month, level)
    seed_rows = index_streaks(t.mart_store, currency, plan.seed) if plan.seed is not None else None
    return backfill_loyalty_mart(t.purchases, t.articles, t.members, plan, seed_rows, currency)


def loyalty_streak_step_from_tables(
    spark: SparkSession, root: str, month="2019-08-31", currency="USD", level=3
) -> DataFrame:
    """This month's buyers with last month's stored streak plus one (1 without one, or at level 1)."""
    t = T.Tables(spark, root)
    m = month_end(month)
    buyers = T.month_filter(t.purchases, m).select("customer_id").distinct()
    previous = index_streaks(t.mart_store, currency, add_months(m, -1))
    return streak_step(buyers, previous, M.check_level(level))


def join_previous_month_from_tables(spark: SparkSession, root: str, month="2019-08-31", currency="USD") -> DataFrame:
    t = T.Tables(spark, root)
    m = month_end(month)
    buyers = T.month_filter(t.purchases, m).select("customer_id").distinct()
    return join_previous_month(buyers, index_streaks(t.mart_store, currency, add_months(m, -1)))


def stored_streaks_from_tables(spark: SparkSession, root: str, month="2019-07-31", currency="USD") -> DataFrame:
    return index_streaks(T.Tables(spark, root).mart_store, currency, month)


def stored_month_index_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return stored_month_index(T.Tables(spark, root).mart_store)


def stored_month_drift_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = T.Tables(spark, root)
    return stored_month_drift(t.mart_store, t.purchases)


def stale_stored_months_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = T.Tables(spark, root)
    return stale_stored_months(t.mart_store, t.purchases)


def currency_store_refresh_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = T.Tables(spark, root)
    return currency_store_refresh(t.mart_store, t.purchases, t.articles, t.members)


def loyalty_store_refresh_from_tables(spark: SparkSession, root: str, level=3) -> DataFrame:
    t = T.Tables(spark, root)
    return loyalty_store_refresh(t.mart_store, t.purchases, t.articles, t.members, level)
