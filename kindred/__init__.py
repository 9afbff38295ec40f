"""kindred: a hybrid recommender built on Spark DataFrames.

From a rating feed and an item catalog with free text, kindred curates the
ratings, fits collaborative (latent-factor) and content (TF-IDF) models, and
ranks items for tables or streams of requests.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``sources``   -- declared schemas, table readers and writers, model bundles,
                  the shared work folder and an upsert table for incremental loads.
* ``functions`` -- column expressions: rating checks, tokenisation, vector dots.
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, indexing,
                  text features, collaborative and content scoring, merging).
* ``plans``     -- end-to-end jobs over a folder of tables, with command lines.
* ``streaming`` -- Structured Streaming jobs with checkpointed, restartable output.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Send kindred's own functions to Python workers inside the task closures.

    Workers then need only PySpark, NumPy and pandas, not an installed copy of
    this package (on a cluster, ``--py-files`` is the alternative).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
