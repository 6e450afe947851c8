"""Queries that train and evaluate models on voxel neighbourhoods."""

from pyspark.sql import DataFrame, SparkSession

from linkvox.box import COMPACT_BOX, SMALL_BOX, Box
from linkvox.operators.learning.patterns import compute_principal_components
from linkvox.operators.learning.studies import (
    compare_augmentation,
    compare_boxes,
    is_held_out,
)
from linkvox.operators.voxels.brightness import cross_validate_threshold
from linkvox.operators.voxels.neighborhoods import (
    build_neighborhoods,
    build_tiles_for_box,
    build_training_records,
    build_records_from_voxels,
)
from linkvox.plans.learning import cluster_textures, segment, train_on_stacks
from linkvox.queries.inputs import load_voxel_tables
from linkvox.sources.stacks import write_files_lazily
from linkvox.sources.tables import read_table
from linkvox.storage.workspace import new_work_folder


def foreground_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the held-out stacks with a saved classifier trained on all other stacks."""
    files = write_files_lazily(
        read_table(spark, sf_dir, "stack_files"), new_work_folder(spark, "stacks")
    )
    return train_on_stacks(files, new_work_folder(spark, "classifier"))


def brightness_threshold_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the best single brightness threshold on held-out scans as a baseline for classifiers."""
    return cross_validate_threshold(*load_voxel_tables(spark, sf_dir))


def classifier_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate classifiers on held-out scans to choose among three box sizes."""
    tiles = build_tiles_for_box(
        COMPACT_BOX, *load_voxel_tables(spark, sf_dir)
    ).checkpointed()
    records = build_training_records(tiles, COMPACT_BOX, packed=True)
    return compare_boxes(
        records, COMPACT_BOX, candidates=[Box(1, 1, 1), SMALL_BOX, COMPACT_BOX]
    )


def rotation_benefit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate whether rotation augmentation makes a classifier invariant to axon orientation."""
    image, distances = load_voxel_tables(spark, sf_dir)
    train_records, holdout_records = (
        build_records_from_voxels(
            image.filter(split_filter),
            distances.filter(split_filter),
            COMPACT_BOX,
            packed=True,
        )
        for split_filter in (~is_held_out(), is_held_out())
    )
    return compare_augmentation(train_records, holdout_records, COMPACT_BOX)


def segment_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on all labelled interior voxels and predict the class of every interior voxel."""
    return segment(
        *load_voxel_tables(spark, sf_dir), new_work_folder(spark, "segmentation")
    )


def neighborhood_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top eight principal components of the 5x5x3 vectors and their explained variance."""
    tiles = build_tiles_for_box(COMPACT_BOX, read_table(spark, sf_dir, "image_voxels"))
    return compute_principal_components(
        build_neighborhoods(tiles, COMPACT_BOX, packed=True)
    )


def neighborhood_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each interior voxel to one of eight unsupervised texture clusters, numbered by increasing brightness."""
    return cluster_textures(
        read_table(spark, sf_dir, "image_voxels"), new_work_folder(spark, "textures")
    )
