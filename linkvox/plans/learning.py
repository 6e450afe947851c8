"""Model training and inference jobs on voxel neighborhoods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.box import COMPACT_BOX, FULL_BOX, Box
from linkvox.functions.vectors import get_packed_value
from linkvox.functions.voxels import STANDARD_LABELS
from linkvox.operators.learning.classifier import Classifier, train_classifier
from linkvox.operators.learning.features import FeatureSet
from linkvox.operators.learning.patterns import (
    assign_clusters,
    fit_kmeans,
    centroids_to_table,
)
from linkvox.operators.learning.studies import is_held_out
from linkvox.operators.voxels.neighborhoods import (
    build_neighborhoods,
    stack_records,
    build_tiles_for_box,
    build_training_records,
)
from linkvox.operators.voxels.stacks import catalog_volumes
from linkvox.sources.vector_tables import write_vectors
from linkvox.storage.workspace import new_work_folder, write_table


def train_on_stacks(
    files: DataFrame, output_folder: str, box: Box = FULL_BOX
) -> DataFrame:
    """Train on the stack pairs in `files(file_name, path)`, save the `model` and score the held-out volumes."""
    catalog = write_table(catalog_volumes(files), f"{output_folder}/catalog")
    classifier = train_classifier(
        stack_records(catalog.filter(~is_held_out()), box, packed=True), FeatureSet(box)
    )
    classifier.save(files.sparkSession, f"{output_folder}/model")
    return classifier.predict(
        stack_records(catalog.filter(is_held_out()), box, packed=True)
    )


def segment(
    image: DataFrame, distances: DataFrame, output_folder: str, box: Box = COMPACT_BOX
) -> DataFrame:
    """Save a `model` trained on all labeled voxels and write `predictions` for voxels with a complete neighborhood."""
    spark = image.sparkSession
    model_path = f"{output_folder}/model"
    tiles = build_tiles_for_box(box, image, distances).checkpointed()
    train_classifier(
        build_training_records(tiles, box, packed=True), FeatureSet(box)
    ).save(spark, model_path)
    vectors = build_neighborhoods(tiles, box, packed=True, labels=STANDARD_LABELS)
    predictions = Classifier.load(spark, model_path).predict(vectors)
    return write_table(
        predictions, f"{output_folder}/predictions", divided_by="volume_id"
    )


def cluster_textures(
    image: DataFrame, output_folder: str, box: Box = COMPACT_BOX, num_clusters: int = 8
) -> DataFrame:
    """Run k-means on neighborhoods, save the centroids to `means`, and return each voxel's `value` and `cluster`.

    The vectors are materialized once because clustering scans them many times.
    """
    vectors = build_neighborhoods(build_tiles_for_box(box, image), box, packed=True)
    vectors = write_vectors(
        vectors, new_work_folder(image.sparkSession, "vectors"), by_volume=False
    )
    centroids = fit_kmeans(vectors, num_clusters)
    write_table(
        image.sparkSession.createDataFrame(centroids_to_table(centroids)),
        f"{output_folder}/means",
    )
    return assign_clusters(
        vectors.withColumn("value", get_packed_value(F.col("features"), box.size // 2)),
        centroids,
    )
