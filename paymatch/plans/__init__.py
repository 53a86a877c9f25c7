"""Jobs: operators bound to the landed tables under one root folder.

Every function here takes ``(spark, root)``, where ``root`` holds one landed
Parquet copy per source (``<root>/<name>.parquet``), and returns a lazy
DataFrame.
"""
