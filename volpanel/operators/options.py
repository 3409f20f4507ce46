"""Option-chain operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volpanel.functions.numeric import normal_cdf
from volpanel.operators.joins import asof_join
from volpanel.operators.ranking import top_k_per_group

CONTRACT_ORDER = ["expiration", "strike", "call_put"]


def nth_contract(chain: DataFrame, index: int = 10) -> DataFrame:
    """The contract at 0-based position ``index`` of each (date, act_symbol) chain.

    Contracts are ordered by expiration, strike, call_put (byte order, case
    sensitive) and then the remaining columns; exact repeated rows count
    once.  Chains with at most ``index`` contracts give no row.  A broad index
    fund can hold a large share of all quotes in deep chains, so the ranking
    is the two-phase top-k of ``top_k_per_group``.
    """
    cols = chain.columns
    rest = [c for c in cols if c not in ("date", "act_symbol", *CONTRACT_ORDER)]
    order = [F.col(c).asc_nulls_first() for c in CONTRACT_ORDER + rest]
    ranked = top_k_per_group(chain, ["date", "act_symbol"], order, index + 1,
                             rank_col="_rank", collapse_copies=True)
    return ranked.where(F.col("_rank") == index + 1).select(*cols)


def chain_summary(chain: DataFrame) -> DataFrame:
    """One row per (date, act_symbol) chain describing its contracts.

    Exact repeated rows count once.  ``call_put`` is compared case-folded, so
    'Call', 'CALL' and 'call' are all calls.  ``mean_iv`` averages the
    non-null implied volatilities; ``crossed_quotes`` counts contracts whose
    bid is above their ask.

    One exchange by (date, act_symbol) serves the copy removal, the distinct
    expiration count and the per-chain aggregate, since each needs rows
    clustered by keys that include the chain key.  A group is one day's
    chain of one underlying, bounded by its listing, while a heavily quoted
    underlying still spreads over its quote dates.
    """
    side = F.lower(F.col("call_put"))
    return (chain.repartition("date", "act_symbol").dropDuplicates()
            .groupBy("date", "act_symbol")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.count(F.when(side == "call", 1)).alias("calls"),
                 F.count(F.when(side == "put", 1)).alias("puts"),
                 F.countDistinct("expiration").alias("expirations"),
                 F.min("expiration").alias("first_expiration"),
                 F.max("expiration").alias("last_expiration"),
                 F.min("strike").alias("min_strike"),
                 F.max("strike").alias("max_strike"),
                 F.avg("vol").alias("mean_iv"),
                 F.count(F.when(F.col("bid") > F.col("ask"), 1)).alias("crossed_quotes")))


def volatility_surface(chain: DataFrame, bars: DataFrame) -> DataFrame:
    """Implied volatility by quote date, underlying, expiration and strike.

    Calls and puts count together; repeated quotes count once, and those without
    a volatility or with an expiration in the past not at all.  ``spot`` is the latest
    positive close of ``bars`` up to the quote date, unadjusted like the strikes;
    ``atm_vol`` is the volatility at the strike nearest to it (the lower one
    of two).  Without such a close, both and ``moneyness`` are null.

    The quotes move once, by quote date and underlying.
    """
    quotes = chain.where(F.col("vol").isNotNull() & ~F.isnan("vol") & (F.col("expiration") >= F.col("date")))
    surface = (quotes.repartition("date", "act_symbol").dropDuplicates()
               .groupBy("date", "act_symbol", "expiration", "strike").agg(F.avg("vol").alias("implied_vol")))
    closes = bars.where("close > 0").select("act_symbol", F.col("date").alias("spot_date"), F.col("close").alias("spot")).distinct()
    spots = asof_join(quotes.select("date", "act_symbol").distinct(), closes, "date", "spot_date", "act_symbol", ["spot"])
    expiration = Window.partitionBy("date", "act_symbol", "expiration")
    distance = F.when(F.col("spot").isNotNull(), F.struct(F.abs(F.col("strike") - F.col("spot")), "strike"))
    return surface.join(spots, ["date", "act_symbol"], "left").select(
        "date", "act_symbol", "expiration", "strike", F.datediff("expiration", "date").alias("days_to_expiry"), "spot",
        (F.col("strike") / F.col("spot")).alias("moneyness"), "implied_vol",
        F.min_by("implied_vol", distance).over(expiration).alias("atm_vol"))


def with_option_value(quotes: DataFrame, name: str) -> DataFrame:
    """Add the value of European calls and puts without interest or dividends.

    ``quotes`` has side ('call', 'put'), spot, strike and ``spread``, the volatility over the option's
    whole life, which is replaced by the value.  At a spread of 0 a call is worth what exercising it
    gives.
    """
    others = [c for c in quotes.columns if c not in ("side", "spread")]
    d = F.when(F.col("spread") > 0, F.ln(F.col("spot") / F.col("strike")) / F.col("spread") + F.col("spread") / 2)
    # Each step is a projection of its own, as the distribution function names its argument many times.
    upper = quotes.withColumn("_upper", d).withColumn("_lower", F.col("_upper") - F.col("spread"))
    call = F.coalesce(F.col("spot") * normal_cdf("_upper") - F.col("strike") * normal_cdf("_lower"),
                      F.greatest(F.lit(0.0), F.col("spot") - F.col("strike")))
    valued = upper.select(*others, "side", call.alias("_call"))
    return valued.select(*others, F.when(F.col("side") == "call", F.col("_call")).otherwise(
        F.col("_call") - F.col("spot") + F.col("strike")).alias(name))


def fair_values(chain: DataFrame, spots: DataFrame) -> DataFrame:
    """Option quotes beside their value at a forecast volatility.

    ``spots`` has (act_symbol, date, spot, forecast_vol), the volatility being annual;
    quotes without such a row are left out, as are those with a strike of 0 or
    less, an expiration not after the quote date, or another side than call and
    put in any case.  Repeated quotes count once.  ``edge`` is the fair value less the middle
    of bid and ask, null without either.
    """
    side = F.lower("call_put")
    quotes = chain.where((F.col("strike") > 0) & (F.col("expiration") > F.col("date")) & side.isin("call", "put"))
    spread = F.col("forecast_vol") * F.sqrt(F.datediff("expiration", "date") / 365)
    priced = quotes.repartition("date", "act_symbol").dropDuplicates().join(spots, ["date", "act_symbol"]).select(
        "date", "act_symbol", "expiration", "strike", "call_put", "spot", "forecast_vol",
        ((F.col("bid") + F.col("ask")) / 2).alias("mid"), side.alias("side"), spread.alias("spread"))
    return with_option_value(priced, "fair_value").select(
        "date", "act_symbol", "expiration", "strike", "call_put", "spot", "forecast_vol", "fair_value", "mid",
        (F.col("fair_value") - F.col("mid")).alias("edge"))
