"""Correcting churn probabilities by the never-falling map that fits the labels best.

The map is an isotonic regression. Neighbouring scores whose churn rates fall are pooled until
no rate falls any more. Ranges of scores are pooled apart from each other first. What is left of
a range are blocks of strictly rising rates, and n labelled scores have no more of these than
about n to the power of 2/3. So the blocks of a whole model fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.ordering import PART, null_safe_join
from churnwise.operators.evaluation import P_COL, Y_COL
from churnwise.session import checkpointed


def pool(counts: Sequence[int], positives: Sequence[int]) -> list[list[int]]:
    """[first row, count, positives] of each pooled block; the blocks' rates strictly rise."""
    blocks: list[list[int]] = []
    for row, (n, pos) in enumerate(zip(counts, positives)):
        block = [row, int(n), int(pos)]
        # The rate before is not below this one, compared in whole numbers.
        while blocks and blocks[-1][2] * block[1] >= block[2] * blocks[-1][1]:
            first, n_before, pos_before = blocks.pop()
            block = [first, n_before + block[1], pos_before + block[2]]
        blocks.append(block)
    return blocks


def recalibrate(labelled: DataFrame, by: str) -> DataFrame:
    """(by, p, n, observed_rate, calibrated) with one row per distinct score of each group.

    `calibrated` never falls as p rises and has the least squared error on the labels among all
    such maps. Its mean over the labelled scores is their churn rate.
    """
    scores = labelled.groupBy(by, P_COL).agg(F.count(F.lit(1)).alias("n"), F.sum(Y_COL).cast("long").alias("pos"))
    # Checkpointed, because range bounds are sampled and must be the same in both uses below.
    scores = checkpointed(scores.repartitionByRange(by, P_COL).withColumn(PART, F.spark_partition_id()))
    kind = scores.schema[by].dataType.simpleString()

    def pool_range(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(P_COL, ignore_index=True)
        firsts = pd.Series({b[0]: rows[P_COL][b[0]] for b in pool(rows["n"], rows["pos"])})
        return rows.assign(block=firsts.reindex(rows.index).ffill())

    def pool_group(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block", ignore_index=True)
        rates = pd.Series({first: pos / n for first, n, pos in pool(blocks["n"], blocks["pos"])})
        return blocks[[by, "block"]].assign(calibrated=rates.reindex(blocks.index).ffill())

    pooled = scores.groupBy(PART, by).applyInPandas(pool_range, f"{by} {kind}, {P_COL} double, n long, pos long, {PART} int, block double")
    pooled = checkpointed(pooled)
    blocks = pooled.groupBy(by, "block").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    fitted = blocks.groupBy(by).applyInPandas(pool_group, f"{by} {kind}, block double, calibrated double")
    return null_safe_join(pooled, fitted, [by, "block"]).select(by, P_COL, "n", (F.col("pos") / F.col("n")).alias("observed_rate"), "calibrated")
