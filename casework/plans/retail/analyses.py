"""Retail basket analyses.

Line amounts are exact decimals: ``gross = qty * price``,
``discount_amount = gross * discount / 100`` (a NULL discount is 0) and
``net = gross - discount_amount``. Every line counts: a repeated row cannot be
told from a second scan of the same product.

Product attributes come from a parent-child tree (Category > Segment > Style);
the flattened tree is a small dimension. Basket
facts are aggregated before any join to the dimension wherever the grouping
allows it, so the join sees one row per product rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.numeric import round_half_up, round_ratio
from casework.operators.combos import count_pairs, top_triple
from casework.operators.hierarchy import ancestors, nearest_ancestors
from casework.operators.quantiles import exact_percentiles
from casework.operators.ranking import best_per_group, top_n
from casework.operators.shares import share_of_group, share_of_total
from casework.sources.sinks import split_quarantine


def priced_lines(lines: DataFrame) -> DataFrame:
    """Add exact ``gross``, ``discount_amount`` and ``net`` to basket lines."""
    gross = (F.col("qty").cast("decimal(12,0)") * F.col("price")).cast("decimal(24,2)")
    disc_pct = F.coalesce(F.col("discount"), F.lit(0)).cast("decimal(5,0)")
    disc = (gross * disc_pct * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(24,4)")
    return (lines.withColumn("gross", gross)
            .withColumn("discount_amount", disc)
            .withColumn("net", (F.col("gross") - F.col("discount_amount")).cast("decimal(24,4)")))


def flatten_product_tree(tree: DataFrame) -> DataFrame:
    """One product-details row per Style node, with its segment and category."""
    anc = nearest_ancestors(tree, F.col("level_name") == "Style", "id", "parent_id",
                            "level_name", "level_text", ["Segment", "Category"])
    styles = tree.where(F.col("level_name") == "Style").select(
        F.col("id").alias("style_id"), "product_id", "price",
        F.col("level_text").alias("style_name"))
    out = styles.join(anc.withColumnRenamed("leaf_id", "style_id"), "style_id", "left")
    name = F.concat(F.col("style_name"), F.lit(" "), F.col("segment_label"), F.lit(" - "),
                    F.col("category_label"))
    return out.select(
        "style_id", "product_id", "price", name.alias("product_name"), "style_name",
        "segment_id", F.col("segment_label").alias("segment_name"),
        "category_id", F.col("category_label").alias("category_name"))


def product_lookup(tree: DataFrame) -> DataFrame:
    """Product details keyed by product code, one row per code."""
    details = flatten_product_tree(tree).where(F.col("product_id").isNotNull())
    one = best_per_group(details, ["product_id"], [F.col("style_id")],
                         ["product_name", "segment_id", "segment_name", "category_id",
                          "category_name"])
    return (one.withColumnRenamed("product_id", "prod_id"))


def headline_metrics(lines: DataFrame) -> DataFrame:
    """Units, gross, discount, net, transactions and distinct products per transaction."""
    per_txn = priced_lines(lines).groupBy("txn_id").agg(
        F.sum("qty").alias("qty"), F.sum("gross").alias("gross"),
        F.sum("discount_amount").alias("disc"), F.sum("net").alias("net"),
        F.count_distinct("prod_id").alias("n_products"))
    total = per_txn.agg(
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.sum("gross").alias("g"), F.sum("disc").alias("d"), F.sum("net").alias("n"),
        F.count(F.lit(1)).alias("transactions"), F.sum("n_products").alias("np"))
    return total.select(
        "total_qty",
        round_half_up("g", 2, 22).alias("gross_revenue"),
        round_half_up("d", 2, 22).alias("total_discount"),
        round_half_up("n", 2, 22).alias("net_revenue"),
        F.col("transactions").cast("bigint").alias("transactions"),
        round_ratio("np", "transactions", 2, 1, 10).alias("products_per_txn"))


def transaction_nets(lines: DataFrame) -> DataFrame:
    """Net revenue and member flag per transaction."""
    return priced_lines(lines).groupBy("txn_id").agg(
        F.sum("net").alias("net"), F.max("member").alias("member"),
        F.sum("discount_amount").alias("discount_amount"))


def revenue_quartiles(lines: DataFrame) -> DataFrame:
    """Exact 25th, 50th and 75th percentiles of transaction net revenue."""
    q = exact_percentiles(transaction_nets(lines), "net", [0.25, 0.5, 0.75])
    return q.select(F.col("p")[0].alias("p25"), F.col("p")[1].alias("p50"),
                    F.col("p")[2].alias("p75"))


def average_discount(lines: DataFrame) -> DataFrame:
    """Total discount amount over the number of transactions."""
    t = transaction_nets(lines).agg(F.count(F.lit(1)).alias("transactions"),
                                    F.sum("discount_amount").alias("d"))
    return t.select(F.col("transactions").cast("bigint"),
                    round_ratio("d", "transactions", 2, 1, 18).alias("avg_discount"))


def member_split(lines: DataFrame) -> DataFrame:
    """Share of transactions by member flag."""
    per_member = transaction_nets(lines).groupBy("member").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"))
    return share_of_total(per_member, "transactions", "pct", 1, 4).select(
        "member", "transactions", "pct")


def member_average_revenue(lines: DataFrame) -> DataFrame:
    """Mean transaction net revenue by member flag."""
    per_member = transaction_nets(lines).groupBy("member").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"), F.sum("net").alias("n"))
    return per_member.select("member", "transactions",
                             round_ratio("n", "transactions", 2, 1, 18).alias("avg_net"))


def top_products(lines: DataFrame, tree: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest gross revenue."""
    gross = priced_lines(lines).groupBy("prod_id").agg(F.sum("gross").alias("g"))
    best = top_n(gross, [F.col("g").desc(), F.col("prod_id").asc()], k, "product_rank")
    return best.join(product_lookup(tree), "prod_id", "left").select(
        "product_rank", "prod_id", "product_name",
        round_half_up("g", 2, 22).alias("gross_revenue"))


def _product_totals(lines: DataFrame) -> DataFrame:
    return priced_lines(lines).groupBy("prod_id").agg(
        F.sum("qty").alias("qty"), F.sum("net").alias("net"),
        F.sum("discount_amount").alias("disc"))


def level_totals(lines: DataFrame, tree: DataFrame, level: str) -> DataFrame:
    """Quantity, net and discount per ``segment`` or ``category``; unknown codes in NULL."""
    per_product = _product_totals(lines).join(product_lookup(tree), "prod_id", "left")
    return per_product.groupBy(f"{level}_id", f"{level}_name").agg(
        F.sum("qty").cast("bigint").alias("total_qty"),
        round_half_up(F.sum("net"), 2, 22).alias("net_revenue"),
        round_half_up(F.sum("disc"), 2, 22).alias("total_discount"))


def level_best_seller(lines: DataFrame, tree: DataFrame, level: str) -> DataFrame:
    """Top product by quantity per segment or category (ties to the smallest code)."""
    per_product = (lines.groupBy("prod_id").agg(F.sum("qty").alias("total_qty"))
                   .join(product_lookup(tree), "prod_id", "inner"))
    best = best_per_group(per_product, [f"{level}_id"],
                          [-F.col("total_qty"), F.col("prod_id")],
                          [f"{level}_name", "prod_id", "product_name", "total_qty"])
    return best.select(f"{level}_id", f"{level}_name", "prod_id", "product_name",
                       F.col("total_qty").cast("bigint"))


def product_share_of_segment(lines: DataFrame, tree: DataFrame) -> DataFrame:
    per_product = _product_totals(lines).join(product_lookup(tree), "prod_id", "inner")
    out = share_of_group(per_product, "net", ["segment_id"], "pct", 2, 5)
    return out.select("segment_id", "prod_id", round_half_up("net", 2, 22).alias("net_revenue"),
                      "pct")


def segment_share_of_category(lines: DataFrame, tree: DataFrame) -> DataFrame:
    per_product = _product_totals(lines).join(product_lookup(tree), "prod_id", "inner")
    per_segment = per_product.groupBy("category_id", "segment_id").agg(F.sum("net").alias("net"))
    out = share_of_group(per_segment, "net", ["category_id"], "pct", 2, 5)
    return out.select("category_id", "segment_id",
                      round_half_up("net", 2, 22).alias("net_revenue"), "pct")


def category_share(lines: DataFrame, tree: DataFrame) -> DataFrame:
    per_product = _product_totals(lines).join(product_lookup(tree), "prod_id", "inner")
    per_category = per_product.groupBy("category_id").agg(F.sum("net").alias("net"))
    out = share_of_total(per_category, "net", "pct", 2, 5)
    return out.select("category_id", round_half_up("net", 2, 22).alias("net_revenue"), "pct")


def product_penetration(lines: DataFrame) -> DataFrame:
    """Per product, the share of all transactions that contain it."""
    pairs = lines.select("txn_id", "prod_id").distinct()
    per_product = pairs.groupBy("prod_id").agg(F.count(F.lit(1)).cast("bigint").alias("transactions"))
    total = lines.agg(F.count_distinct("txn_id").alias("_total"))
    return share_of_total(per_product, "transactions", "pct", 2, 5, total_df=total)


def top_product_triples(lines: DataFrame) -> DataFrame:
    """The triple of distinct products found together in the most transactions."""
    best = top_triple(lines, "txn_id", "prod_id")
    return best.select(F.col("i1").alias("product_1"), F.col("i2").alias("product_2"),
                       F.col("i3").alias("product_3"),
                       F.col("baskets").cast("bigint").alias("transactions"))


def monthly_report(lines: DataFrame, tree: DataFrame, month: str = "2021-01") -> DataFrame:
    """One month's metrics as a long table of (metric, dimension, dim_value, value)."""
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    end = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00")) + F.expr("interval 1 month")
    month_lines = lines.where((F.col("start_txn_time") >= start) & (F.col("start_txn_time") < end))
    priced = priced_lines(month_lines)
    per_product = priced.groupBy("prod_id").agg(
        F.sum("qty").alias("total_qty"), F.sum("gross").alias("gross_revenue"),
        F.sum("discount_amount").alias("total_discount"), F.sum("net").alias("net_revenue"),
    ).join(product_lookup(tree), "prod_id", "left")
    metrics = ["total_qty", "gross_revenue", "total_discount", "net_revenue"]

    def long(df: DataFrame, dimension: str, value_col) -> DataFrame:
        agg = df.groupBy(value_col.alias("dim_value")).agg(
            *[F.sum(m).cast("decimal(38,4)").alias(m) for m in metrics])
        return agg.select(F.lit(dimension).alias("dimension"), "dim_value", F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                      for m in metrics])).alias("m")).select(
            "m.metric", "dimension", "dim_value", "m.value")

    totals = long(per_product, "all", F.lit(None).cast("string"))
    by_cat = long(per_product, "category", F.col("category_name"))
    by_seg = long(per_product, "segment", F.col("segment_name"))
    per_txn = month_lines.groupBy("txn_id").agg(F.count_distinct("prod_id").alias("np"))
    txn = per_txn.agg(F.count(F.lit(1)).alias("t"), F.sum("np").alias("np")).select(
        F.explode(F.array(
            F.struct(F.lit("transactions").alias("metric"),
                     F.col("t").cast("decimal(38,4)").alias("value")),
            F.struct(F.lit("products_per_txn").alias("metric"),
                     round_ratio("np", "t", 2, 1).cast("decimal(38,4)").alias("value")))).alias("m")
    ).select("m.metric", F.lit("all").alias("dimension"),
             F.lit(None).cast("string").alias("dim_value"), "m.value")
    out = totals.unionByName(by_cat).unionByName(by_seg).unionByName(txn)
    return out.select(F.lit(month).alias("report_month"), "metric", "dimension", "dim_value",
                      round_half_up("value", 2, 38).alias("value"))


def validate_lines(lines: DataFrame, tree: DataFrame):
    """Split raw lines into (priced good lines, quarantined lines with a reason)."""
    codes = (tree.where(F.col("product_id").isNotNull()).select(
            F.col("product_id").alias("_code")).distinct())
    tagged = lines.join(codes, F.col("prod_id") == F.col("_code"), "left")
    rules = [
        ("missing_txn_id", F.col("txn_id").isNull()),
        ("missing_prod_id", F.col("prod_id").isNull()),
        ("missing_qty", F.col("qty").isNull()),
        ("missing_price", F.col("price").isNull()),
        ("missing_time", F.col("start_txn_time").isNull()),
        ("qty_not_positive", F.col("qty") <= 0),
        ("negative_price", F.col("price") < 0),
        ("discount_out_of_range", F.col("discount").isNotNull()
         & ((F.col("discount") < 0) | (F.col("discount") > 100))),
        ("unknown_product", F.col("_code").isNull()),
    ]
    good, bad = split_quarantine(tagged, rules)
    good = priced_lines(good.drop("_code").withColumn(
        "discount", F.coalesce(F.col("discount"), F.lit(0))))
    good = good.select("prod_id", "qty", "price", "discount", "member", "txn_id",
                       "start_txn_time", "gross", "discount_amount", "net",
                       F.to_date("start_txn_time").alias("txn_date"))
    return good, bad.drop("_code")


# --- literal readings (published as ``<name>_as_written``) ---------------------

def average_discount_percent(lines: DataFrame) -> DataFrame:
    """Mean discount percentage over lines, one decimal."""
    t = lines.agg(F.sum("discount").alias("s"), F.count("discount").alias("n"))
    return t.select(round_ratio("s", "n", 1, 1, 10).alias("avg_discount"))


def member_line_split(lines: DataFrame) -> DataFrame:
    """Share of basket lines by member flag, one decimal."""
    per = lines.groupBy("member").agg(F.count("prod_id").cast("bigint").alias("lines"))
    return share_of_total(per, "lines", "pct", 1, 4).select("member", "lines", "pct")


def pair_affinity(lines: DataFrame) -> DataFrame:
    """Support, confidence in both directions and lift of products that share a basket."""
    items = lines.select("txn_id", "prod_id").distinct()
    pairs = count_pairs(items, "txn_id", "prod_id")
    alone = items.groupBy("prod_id").agg(F.count(F.lit(1)).alias("n"))
    baskets = items.agg(F.count_distinct("txn_id").alias("all"))
    both = pairs.join(alone.select(F.col("prod_id").alias("i1"), F.col("n").alias("n1")), "i1") \
        .join(alone.select(F.col("prod_id").alias("i2"), F.col("n").alias("n2")), "i2") \
        .crossJoin(F.broadcast(baskets))
    together = F.col("baskets")
    return both.select(
        F.col("i1").alias("product_1"), F.col("i2").alias("product_2"),
        together.alias("transactions"), (together / F.col("all")).alias("support"),
        (together / F.col("n1")).alias("confidence_1_to_2"),
        (together / F.col("n2")).alias("confidence_2_to_1"),
        ((together / F.col("n1")) / (F.col("n2") / F.col("all"))).alias("lift"))


def tree_sales(lines: DataFrame, tree: DataFrame) -> DataFrame:
    """Units and net revenue of every tree node, with everything below it.

    Lines are summed per product first; a product's sums then go to its node and to all of
    the node's ancestors.
    """
    nodes = tree.where(F.col("product_id").isNotNull()).groupBy(
        F.col("product_id").alias("prod_id")).agg(F.min("id").alias("node"))
    sold = priced_lines(lines).groupBy("prod_id").agg(F.sum("qty").alias("units"),
                                                      F.sum("net").alias("net"))
    below = sold.join(nodes, "prod_id").join(ancestors(tree, "id", "parent_id"), "node").groupBy(
        F.col("ancestor").alias("id")).agg(F.sum("units").alias("units"), F.sum("net").alias("net"))
    return tree.join(below, "id", "left").select(
        "id", "parent_id", "level_name", "level_text",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(round_half_up("net", 2, 22), F.lit(0).cast("decimal(22,2)"))
        .alias("net_revenue"))


def daily_product_sales(lines: DataFrame) -> DataFrame:
    """Transactions, units, gross and net per day and product, over validated lines."""
    return lines.groupBy("txn_date", "prod_id").agg(
        F.count_distinct("txn_id").alias("transactions"), F.sum("qty").alias("units"),
        F.sum("gross").alias("gross"), F.sum("net").alias("net"))
