"""Repairing the keys of sales: missing ones, and one store or supplier spelled in several ways."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.matching import folded
from ..operators.membership import with_candidates, with_membership
from ..schema import DIMENSIONS, WIDE_TYPES

#: Per dimension, the other columns of a sale that tell which key it should have.
EVIDENCE: dict[str, list[str]] = {
    "customer": ["customer_email"],
    "seller": ["seller_email"],
    "product": ["product_name", "product_description"],
    "store": ["store_email"],
    "supplier": ["supplier_phone"],
}


def _comparable(column: str):
    return folded(column) if WIDE_TYPES[column] == "string" else F.col(column)


def _lent(wide: DataFrame, filled: DataFrame, name: str) -> DataFrame:
    """Null key parts of one dimension that other sales agree on: id, column_name and donor, the id of the lending sale."""
    key = DIMENSIONS[name]["wide_key"]
    known = [f"_evidence{i}" for i in range(len(EVIDENCE[name]))]
    same = [f"_same_{k}" for k in key]

    def compared(rows: DataFrame) -> DataFrame:
        # Evidence may be a text of thousands of words, so its digest is compared.
        return rows.select(
            "id",
            *[F.unhex(F.sha2(folded(c), 256)).alias(k) for c, k in zip(EVIDENCE[name], known)],
            *[_comparable(k).alias(s) for k, s in zip(key, same)],
        ).dropna(subset=known)

    lending = with_membership(wide.select("id", *key, *EVIDENCE[name]), filled.where(F.col("column_name").isin(key)).select("id"), "id", "_filled")
    keys = compared(lending.where("not _filled").dropna(subset=key)).groupBy(*known, *same).agg(F.min("id").alias("donor"))

    # For each choice of key parts that a sale may have; one row per key is left here, so the count tells whether all donors agree.
    agreed = [
        keys.groupBy(*known, *present).agg(F.count(F.lit(1)).alias("keys"), F.min("donor").alias("donor")).where("keys = 1").drop("keys")
        for size in range(len(key))
        for present in combinations(same, size)
    ]
    agreed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), agreed)
    lacking = compared(wide.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])))
    # Parts that a sale lacks are null on both sides.
    matches = [lacking[c].eqNullSafe(agreed[c]) for c in agreed.columns if c != "donor"]
    absent = F.array_compact(F.array(*[F.when(lacking[s].isNull(), F.lit(k)) for k, s in zip(key, same)]))
    return lacking.join(agreed, matches).select("id", F.explode(absent).alias("column_name"), "donor")


def missing_keys(wide: DataFrame, filled: DataFrame) -> DataFrame:
    """Values for the null keys of sales whose other columns point to one key: id, column_name, value.

    A sale lends its key to another if that key is whole, the evidence of both is the
    same and not null, and so is every key part that the other sale has.  If those
    sales name more than one key, nothing is filled.  Letter case and white space at
    the ends make no difference; the value is spelled as in the lending sale of smallest id.

    ``filled`` (id, column_name) names cells filled earlier: they lend nothing.
    Sales are counted per evidence and key before they are compared, so evidence that a
    third of all sales share shuffles one row per key and task.  Which sale lends to which
    is stored, so the values of all dimensions are looked up in one pass over the sales.
    """
    lent = reduce(DataFrame.unionByName, [_lent(wide, filled, name) for name in EVIDENCE]).checkpoint(eager=True)
    columns = [k for name in EVIDENCE for k in DIMENSIONS[name]["wide_key"]]
    sales = wide.select(F.col("id").alias("donor"), *[F.col(c).cast("string").alias(c) for c in columns])
    donors = with_candidates(sales, lent.select("donor"), "donor", "_marked").where("_marked")
    return lent.join(donors.unpivot("donor", columns, "column_name", "value"), ["donor", "column_name"]).select("id", "column_name", "value")


def spellings(wide: DataFrame, name: str) -> DataFrame:
    """Each exact key of the store or supplier dimension (nulls included), with the spelling that stands for it.

    Keys are the same if all parts are equal but for letter case and white space at the
    ends; a null equals only a null.  The spelling of the sale with the smallest id stands
    for all of them, in columns named ``as_<key part>``.
    """
    key = DIMENSIONS[name]["wide_key"]
    exact = wide.groupBy(*key).agg(F.min("id").alias("first"))
    merged = [folded(k).alias(f"_same_{k}") for k in key]
    chosen = exact.groupBy(*merged).agg(F.min_by(F.struct(*key), "first").alias("chosen"))
    same = reduce(lambda a, b: a & b, [folded(k).eqNullSafe(F.col(f"_same_{k}")) for k in key])
    return exact.join(chosen, same).select(*key, *[F.col(f"chosen.{k}").alias(f"as_{k}") for k in key])


def conformed(wide: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """The wide table with every store and supplier key in the one spelling that ``known`` gives for it."""
    columns = wide.columns
    for name, table in known.items():
        key = DIMENSIONS[name]["wide_key"]
        exact = table.select(*[F.col(k).alias(f"_{k}") for k in key], *[f"as_{k}" for k in key])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
        wide = wide.join(exact, same).select(*[F.col(f"as_{c}").alias(c) if c in key else F.col(c) for c in columns])
    return wide


def conformed_sales(star: dict[str, DataFrame], known: dict[str, DataFrame]) -> DataFrame:
    """Per store and supplier of a conformed star: its key, the spellings merged into it, its sales and revenue."""
    found = []
    for name, table in known.items():
        spec = DIMENSIONS[name]
        first, second = spec["wide_key"]
        sales = star["fact_sales"].groupBy(spec["id"]).agg(F.count(F.lit(1)).alias("num_sales"), F.sum("sale_total_price").cast("decimal(22,2)").alias("total_revenue"))
        merged = table.groupBy(F.col(f"as_{first}").alias(first), F.col(f"as_{second}").alias(second)).agg(F.count(F.lit(1)).alias("spellings"))
        found.append(
            star[spec["table"]]
            .select(spec["id"], first, second)
            .join(sales, spec["id"])
            .join(merged, [first, second])
            .select(F.lit(name).alias("dimension"), F.col(first).alias("name"), F.col(second).alias("city_or_email"), "spellings", "num_sales", "total_revenue")
        )
    return reduce(DataFrame.unionByName, found)
