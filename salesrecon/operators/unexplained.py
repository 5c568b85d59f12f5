"""What is behind the revenue gaps that repeats and old prices do not explain."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.functions import round_money

CAUSES = ["refused", "miscased", "unpriced", "doubled"]
LINE = ["book", "month", "source", "source_row"]


def _plain(code: Column) -> Column:
    return F.translate(code, ascii_uppercase, ascii_lowercase)


def with_old_price(lines: DataFrame, first_prices: DataFrame) -> DataFrame:
    """``lines`` with the price that the old workbook's lookup gave them.

    ``exact_price`` is the first price of exactly the line's code. ``old_price`` also finds a code that is
    written in other case (A to Z), the first one in binary order.
    """
    exact = first_prices.select("product_code", F.col("legacy_price").alias("exact_price"))
    folded = first_prices.groupBy(_plain(F.col("product_code")).alias("plain_code")).agg(
        F.min_by("legacy_price", "product_code").alias("folded_price"))
    return lines.join(exact, "product_code", "left").withColumn(
        "plain_code", _plain(F.col("product_code"))).join(folded, "plain_code", "left").withColumn(
        "old_price", F.coalesce("exact_price", "folded_price")).drop("plain_code", "folded_price")


def unexplained_causes(statuses: DataFrame, reported: DataFrame, refused: DataFrame, flagged: DataFrame,
                       fact: DataFrame, first_prices: DataFrame, reps: DataFrame) -> DataFrame:
    """The unexplained part of each month's revenue gap by cause: ``book, month, unexplained``, the four
    causes and ``rest``. Months whose reported revenue is no number have no row.

    ``refused``: lines that a row rule refused but the old workbook counted. ``miscased``: lines whose code
    only the old lookup found, as it ignored case. ``unpriced``: real lines sold before their product's
    first price. ``doubled``: lines counted once for each row of a rep listed several times.
    """
    numbers = reported.where((F.col("measure") == "Revenue") & F.col("num").isNotNull()).select("book", "label")
    months = statuses.where(F.col("status") == "unexplained").join(numbers, ["book", "label"], "left_semi")

    def part(lines: DataFrame, cause: str, value: Column) -> DataFrame:
        return lines.select("book", "month", F.lit(cause).alias("cause"), value.cast("decimal(38,8)").alias("value"))

    pasted = with_old_price(flagged.select(*LINE, "product_code", "qty"), first_prices)
    sold = fact.select(*LINE, "product_code", "rep_code", "qty", "unit_price").join(
        first_prices.select("product_code", "legacy_price"), "product_code")
    listed = reps.groupBy("rep_code").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    # The fact has such lines once for each row of their rep.
    once = [*LINE, "qty", "legacy_price"]
    values = (
        part(with_old_price(refused, first_prices), "refused", -F.col("quantity") * F.col("old_price"))
        .unionByName(part(pasted.where(F.col("exact_price").isNull()), "miscased", -F.col("qty") * F.col("old_price")))
        .unionByName(part(sold.where(F.col("unit_price").isNull()).select(*once).distinct(), "unpriced",
                          -F.col("qty") * F.col("legacy_price")))
        .unionByName(part(sold.where(F.col("unit_price").isNotNull()).join(listed, "rep_code")
                          .select(*once, "rows").distinct(), "doubled",
                          F.col("qty") * F.col("legacy_price") * (F.col("rows") - 1).cast("int")))
    )
    sums = values.groupBy("book", "month").agg(*[
        round_money(F.sum(F.when(F.col("cause") == c, F.col("value")))).alias(c) for c in CAUSES])
    zero = F.lit(0).cast("decimal(18,2)")
    return months.join(sums, ["book", "month"], "left").select(
        "book", "month", "unexplained", *[F.coalesce(c, zero).alias(c) for c in CAUSES]).withColumn(
        "rest", (F.col("unexplained") - sum((F.col(c) for c in CAUSES), zero)).cast("decimal(18,2)"))


def unexplained_invoices(causes: DataFrame, legacy_priced: DataFrame) -> DataFrame:
    """Invoices whose old value fits what is left unexplained: ``book, month, invoice, second_invoice,
    kind, rest``.

    One invoice, or two together, worth exactly the rest may have been left out (``omitted``), and worth
    minus the rest counted once too often (``doubled``). The second invoice is found by joining on the value
    that the first one lacks, so only pairs that fit are formed.
    """
    rests = causes.where(F.col("rest") != 0).select(
        "book", "month", "rest", F.inline(F.array(*[
            F.struct(F.lit(kind).alias("kind"), value.cast("decimal(28,2)").alias("wanted"))
            for kind, value in (("omitted", F.col("rest")), ("doubled", -F.col("rest")))])))
    values = legacy_priced.where(F.col("invoice").isNotNull()).join(
        causes.where(F.col("rest") != 0).select("book", "month"), ["book", "month"], "left_semi").groupBy(
        "book", "month", "invoice").agg(F.sum("legacy_revenue").cast("decimal(28,2)").alias("value")).where("value != 0")
    lacking = rests.join(values, ["book", "month"]).withColumn(
        "lack", (F.col("wanted") - F.col("value")).cast("decimal(28,2)"))
    single = lacking.where("lack = 0").withColumn("second_invoice", F.lit(None).cast("string"))
    second = values.select("book", "month", F.col("invoice").alias("second_invoice"), F.col("value").alias("lack"))
    pairs = lacking.join(second, ["book", "month", "lack"]).where(F.col("invoice") < F.col("second_invoice"))
    columns = ["book", "month", "invoice", "second_invoice", "kind", "rest"]
    return single.select(*columns).unionByName(pairs.select(*columns))


def cutover_readiness(statuses: DataFrame, causes: DataFrame) -> DataFrame:
    """How far each branch's old Summary and the new figures agree: ``book, compared, matched, explained,
    traced, open_months, open_gap, clean_months, last_open``.

    ``causes`` are those of ``unexplained_causes``. A month that they explain to the cent is ``traced``; any
    other unexplained month is open. ``clean_months`` counts the compared months after the last open one: once
    it is long enough, the branch's workbook can go.
    """
    is_open = (F.col("status") == "unexplained") & ~F.coalesce(F.col("rest") == 0, F.lit(False))
    months = statuses.where(~F.col("is_new")).select("book", "month", "status").join(
        causes.select("book", "month", "rest"), ["book", "month"], "left").withColumn("is_open", is_open)
    last = months.where("is_open").groupBy("book").agg(F.max("month").alias("last_open"))
    gap = F.sum(F.when(F.col("is_open"), F.abs("rest")))
    return months.join(last, "book", "left").groupBy("book").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("status") == "match").alias("matched"),
        F.count_if(F.col("status") == "explained").alias("explained"),
        F.count_if((F.col("status") == "unexplained") & ~F.col("is_open")).alias("traced"),
        F.count_if("is_open").alias("open_months"),
        F.coalesce(gap, F.lit(0)).cast("decimal(18,2)").alias("open_gap"),
        F.count_if(F.col("last_open").isNull() | (F.col("month") > F.col("last_open"))).alias("clean_months"),
        F.max("last_open").alias("last_open"))
