"""Inspect fitted models: tree structure, feature attribution and feature drift."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from turnout.functions.expressions import (
    aggregate,
    create_literal_df,
    literal,
    with_columns,
)
from turnout.models.encoding import deciles, split_inputs, unpivot
from turnout.models.portfolio import rescore
from turnout.models.risk_model import ModelStore, RiskModel
from turnout.operators.slots import SLOT_KEY
from turnout.runtime import broadcast_if_small, collect_small, materialize

_NODES_SCHEMA = "tree_no int, node_no int, input_name string, gain double"
_ALL_CLINICS = "(all)"
_MIN_BIN_SHARE = 0.0001


class _Split(NamedTuple):
    input_name: str
    gain: float
    goes_left: str


def _walk_tree(
    model: RiskModel, node, number: int = 1
) -> Iterator[tuple[int, _Split | None]]:
    """Traverse a Spark decision tree in preorder. Node k has children 2k and 2k + 1, and leaves have no split."""
    if node.numDescendants() == 0:
        yield number, None
        return
    split = node.split()
    feature = model.encoding.elements[split.featureIndex()]
    yield number, _Split(
        feature.input_name,
        node.gain(),
        f"{feature.sql} <= {literal(split.threshold())}",
    )
    yield from _walk_tree(model, node.leftChild(), 2 * number)
    yield from _walk_tree(model, node.rightChild(), 2 * number + 1)


def _leaf_number_expr(tree: Mapping[int, _Split | None], number: int = 1) -> str:
    if tree[number] is None:
        return str(number)
    return f"IF({tree[number].goes_left}, {_leaf_number_expr(tree, 2 * number)}, {_leaf_number_expr(tree, 2 * number + 1)})"


def tree_nodes(model: RiskModel | None, labelled_df: DataFrame) -> DataFrame:
    """Return one row per tree node with its split and the number of rows and absences that reach it."""
    spark = labelled_df.sparkSession
    if model is None:
        return create_literal_df(
            spark, [], f"{_NODES_SCHEMA}, training_rows bigint, absences bigint"
        )
    trees = [
        dict(_walk_tree(model, tree._java_obj.rootNode())) for tree in model.trees.trees
    ]
    node_rows = [
        (tree_no, node_no, split and split.input_name, split and split.gain)
        for tree_no, tree in enumerate(trees, start=1)
        for node_no, split in tree.items()
    ]
    leaves_expr = (
        f"posexplode(array({', '.join(map(_leaf_number_expr, trees))})) AS (tree, leaf)"
    )
    leaf_counts_df = (
        model.encoding.mark_rare(labelled_df)
        .selectExpr("label", leaves_expr)
        .groupBy("tree", "leaf", "label")
        .count()
    )
    path_expr = (
        "transform(sequence(0, length(bin(leaf)) - 1), up -> shiftright(leaf, up))"
    )
    visits_df = with_columns(
        leaf_counts_df, tree_no="tree + 1", node_no=f"explode({path_expr})"
    )
    nodes_df = create_literal_df(spark, node_rows, _NODES_SCHEMA)
    return aggregate(
        nodes_df.join(visits_df, ["tree_no", "node_no"], "left").groupBy(
            *nodes_df.columns
        ),
        training_rows="coalesce(sum(count), 0)",
        absences="coalesce(sum(count * label), 0)",
    )


def input_effects(
    predictions_df: DataFrame, input_cols: Sequence[str], store: ModelStore
) -> DataFrame:
    """Return, per scored slot and feature, the ``typical_score`` with that feature imputed and its ``effect``.

    Models impute missing values themselves, so setting a feature to null is enough to ablate it.
    """
    scored_df = materialize(
        predictions_df.filter("score IS NOT NULL").withColumnRenamed(
            "score", "given_score"
        )
    )
    exploded_df = with_columns(
        scored_df, input_name=f"explode(array({', '.join(map(literal, input_cols))}))"
    )
    ablated_df = with_columns(
        exploded_df,
        is_missing=" OR ".join(
            f"input_name = {literal(name)} AND {name} IS NULL" for name in input_cols
        ),
        **{
            name: f"IF(input_name = {literal(name)}, NULL, {name})"
            for name in input_cols
        },
    )
    window_spec = f"PARTITION BY {', '.join(SLOT_KEY)} ORDER BY given_score - score DESC, input_name"
    return with_columns(
        rescore(ablated_df, store), place=f"row_number() OVER ({window_spec})"
    ).selectExpr(
        *SLOT_KEY,
        "input_name",
        "model_name",
        "is_missing",
        "given_score AS score",
        "listed",
        "score AS typical_score",
        "given_score - score AS effect",
        "place",
    )


def input_drift(
    train_df: DataFrame, holdout_df: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI), overall and per clinic present in both DataFrames.

    Numeric features are binned at the training deciles and categorical features by value. Nulls get a separate bin.
    """
    numeric_cols, _ = split_inputs(train_df, input_cols)
    edge_exprs = defaultdict(list)
    for name, edge in collect_small(deciles(train_df, numeric_cols), "deciles"):
        edge_exprs[name].append(f"int({name} > {literal(edge)})")
    combined_df = with_columns(train_df, is_later="false").unionByName(
        with_columns(holdout_df, is_later="true")
    )
    binned_df = with_columns(
        combined_df,
        **{
            name: " + ".join([f"nvl2({name}, 0, NULL)", *edge_exprs[name]])
            for name in numeric_cols
        },
    )
    pooled_df = with_columns(
        binned_df,
        clinic=f"explode(array_compact(array(clinic, {literal(_ALL_CLINICS)})))",
    )
    totals_df = aggregate(
        pooled_df.groupBy("clinic"),
        train_rows="count_if(NOT is_later)",
        holdout_rows="count_if(is_later)",
    )
    bin_counts_df = aggregate(
        unpivot(pooled_df, input_cols, "string", ["clinic", "is_later"]).groupBy(
            "clinic", "input_name", "value"
        ),
        in_train="count_if(NOT is_later)",
        in_later="count_if(is_later)",
    )
    proportions_df = with_columns(
        bin_counts_df.join(
            broadcast_if_small(totals_df.filter("train_rows > 0 AND holdout_rows > 0")),
            "clinic",
        ),
        was=f"greatest(in_train / train_rows, {literal(_MIN_BIN_SHARE)})",
        became=f"greatest(in_later / holdout_rows, {literal(_MIN_BIN_SHARE)})",
    )
    return aggregate(
        proportions_df.groupBy("clinic", "input_name", "train_rows", "holdout_rows"),
        train_nulls="sum(IF(value IS NULL, in_train, 0))",
        holdout_nulls="sum(IF(value IS NULL, in_later, 0))",
        drift="sum((became - was) * ln(became / was))",
    )
