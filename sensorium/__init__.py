"""sensorium: Spark-native classification of variable-length multichannel time series.

The package turns raw, dirty step tables into clean series, per-series feature
vectors and fixed-length matrices; draws reproducible undersampled training
rounds; trains and scores boosted-tree and neural classifiers; evaluates them;
and blends their predictions.  Every job is a DataFrame plan, so it runs the
same on ``local[*]`` as on a large cluster.

Sub-packages:

* ``sources``   - table readers, step cleaning, label validation, ``.npy``
                  landing files, prediction CSV files.
* ``functions`` - Column builders (missing-value handling, seeded keys).
* ``operators`` - DataFrame -> DataFrame operators (features, profiles,
                  sampling, sequence shaping, network layers, metrics,
                  ensembling, skew-safe ranking).
* ``plans``     - whole jobs wired from the operators, one per named query.
* ``streaming`` - Structured Streaming upserts of arriving steps.
"""

__all__ = ["session", "schema"]
