"""Product recommendations based on matrix factorization of customer purchase history."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.functions.frames import literal_frame
from hectoscope.operators.joins import lookup_join
from hectoscope.operators.ranking import running_totals, top_k
from hectoscope.sources.scratch import materialize, write_parquet

ALS_SETTINGS = {"rank": 32, "maxIter": 6, "regParam": 0.2, "alpha": 2.0, "seed": 0}
PURCHASES_PER_BLOCK = 2_000_000

# Target dimensions of a tile, the part of the customer-product matrix that a task scores at once.
TILE_CUSTOMERS, TILE_PRODUCTS = 2048, 2048


@dataclass(frozen=True)
class Recommender:
    """Latent factors (``features``) per ``customer`` and ``product``, scored by dot product."""

    customers: DataFrame
    products: DataFrame

    @classmethod
    def fit(cls, purchases_df: DataFrame) -> Recommender:
        """Fit on materialized purchases with one row per ``customer`` and ``product`` pair.

        Factors are learned with implicit-feedback ALS. Each product's factors are then scaled by
        the fraction of its purchases that are ``recent``, to avoid recommending declining products.
        """
        n_blocks = math.ceil(purchases_df.count() / PURCHASES_PER_BLOCK)
        keys = ("customer", "product")
        if n_blocks == 0:
            schemas = ({key: "bigint", "features": "array<double>"} for key in keys)
            return cls(
                *(
                    literal_frame(purchases_df.sparkSession, [], **schema)
                    for schema in schemas
                )
            )

        recency_weight = F.expr("(count_if(recent) + 0.5D) / (count(*) + 1) AS scale")
        customers_df = _with_integer_id(
            purchases_df.groupBy("customer").agg(F.lit(1.0).alias("scale"))
        )
        products_df = _with_integer_id(
            purchases_df.groupBy("product").agg(recency_weight)
        )
        ratings_df = purchases_df.select(*keys, F.lit(1.0).alias("rating"))
        for key, ids_df in zip(keys, (customers_df, products_df)):
            ratings_df = lookup_join(
                ratings_df, ids_df.selectExpr(key, f"id AS {key}_id"), [key]
            )
        als = ALS(userCol="customer_id", itemCol="product_id", **ALS_SETTINGS)
        model = als.setImplicitPrefs(True).setNumBlocks(n_blocks).fit(ratings_df)

        def scale_factors(ids_df: DataFrame, factors_df: DataFrame) -> DataFrame:
            scaled_expr = "transform(features, x -> x * scale) AS features"
            return ids_df.join(factors_df, "id").selectExpr(
                ids_df.columns[0], scaled_expr
            )

        return cls(
            scale_factors(customers_df, model.userFactors),
            scale_factors(products_df, model.itemFactors),
        )

    def saved(self, path: str) -> Recommender:
        """Write the model to a new directory and return a copy backed by the written files."""
        customers_df = write_parquet(self.customers, f"{path}/customers")
        return Recommender(
            customers_df, write_parquet(self.products, f"{path}/products")
        )

    def recommend(
        self, targets_df: DataFrame, purchases_df: DataFrame, k: int
    ) -> DataFrame:
        """Recommend the top ``k`` unpurchased products for each ``customer`` in ``targets_df``.

        Returns ``(customer, product, score, rank)``, breaking ties by lowest product ID. Scores are
        computed in tiles of bounded size, and each tile emits only its top ``k`` per customer.
        """
        customers_df = self.customers.join(targets_df, "customer", "left_semi")
        n_rows = math.ceil(max(targets_df.count(), 1) / TILE_CUSTOMERS)
        n_columns = math.ceil(max(self.products.count(), 1) / TILE_PRODUCTS)
        row_expr = f"int(pmod(xxhash64(customer), {n_rows})) AS row"
        col_expr = f"int(pmod(xxhash64(product), {n_columns})) AS col"
        tiles_df = purchases_df.selectExpr(
            "customer", "product", row_expr, col_expr
        ).join(targets_df, "customer", "semi")
        for factors_df in (
            customers_df.selectExpr(
                "*", row_expr, f"explode(sequence(0, {n_columns - 1})) AS col"
            ),
            self.products.selectExpr(
                "*", f"explode(sequence(0, {n_rows - 1})) AS row", col_expr
            ),
        ):
            tiles_df = tiles_df.unionByName(factors_df, allowMissingColumns=True)
        schema = "customer bigint, product bigint, score double"
        candidates_df = tiles_df.groupBy("row", "col").applyInArrow(
            lambda tile: _top_k_in_tile(tile, k), schema
        )
        return top_k(candidates_df, ["customer"], [F.desc("score"), "product"], k)


def _with_integer_id(ids: DataFrame) -> DataFrame:
    """Add ``id``, the rank of the first column, because ALS only supports 32-bit IDs."""
    materialized_df = materialize(ids).selectExpr("*", "0 AS all", "1L AS n")
    ranked_df = running_totals(materialized_df, ["all"], ids.columns[:1])
    return materialize(ranked_df.selectExpr(*ids.columns, "int(n_before) AS id"))


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    def extract_factors(key: str, other_key: str) -> tuple[np.ndarray, np.ndarray]:
        rows = tile.filter(pc.field(other_key).is_null()).sort_by(key)
        factors = rows["features"].combine_chunks().flatten().to_numpy()
        return rows[key].to_numpy(), factors.reshape(max(len(rows), 1), -1)

    customers, customer_factors = extract_factors("customer", "product")
    products, product_factors = extract_factors("product", "customer")
    scores = np.empty((len(customers), len(products)))
    if scores.size:
        scores = customer_factors @ product_factors.T
        purchases = tile.filter(pc.field("features").is_null())
        customer_indexes = np.searchsorted(customers, purchases["customer"])
        scores[customer_indexes, np.searchsorted(products, purchases["product"])] = (
            -np.inf
        )
    top_indexes = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    top_scores = np.take_along_axis(scores, top_indexes, axis=1)
    is_valid = np.isfinite(top_scores)
    candidates = {
        "customer": customers[is_valid.nonzero()[0]],
        "product": products[top_indexes[is_valid]],
    }
    return pa.table(candidates | {"score": top_scores[is_valid]})
