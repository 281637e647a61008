"""amity: social-network analytics and seeded clustering on Spark DataFrames.

Two families of jobs live here:

* relational jobs over three social tables (``profiles``, ``associates``,
  ``access_logs``): education counts, most visited pages, friendship degrees,
  activity and inactivity reports, streaming visit counters;
* clustering jobs over numeric vectors (``points``, ``colleges`` or any table):
  seeded k-means and k-medoids with fixed-round or relative-change stopping,
  per-round history, restartable state, reports and labelled output.

Every job takes DataFrames (or a folder of Parquet tables) and returns a lazy
DataFrame; the heavy work always runs inside Spark.
"""
