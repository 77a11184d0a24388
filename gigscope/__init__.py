"""gigscope: a Spark-native live-music venue recommender and price-tick roll-up.

The library turns raw term-service responses and concert listings into genre
vectors, clusters venues by the sound of the acts they book, answers bulk
recommendation requests, and rolls price ticks up into 30-minute bars.  Every
step is a DataFrame transformation, so Catalyst and adaptive execution plan it
for the cluster at hand.

Sub-packages:

* ``sources``   -- readers for the raw inputs and writers for the serving tables
* ``functions`` -- column expressions (scores, billing weights, slots, vectors)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
