"""dinelake: merchant analytics, warehouse layers and batch recommendations on Spark.

Every operator is a function from DataFrames to a DataFrame; the ``plans`` package
wires them into whole jobs that read a folder of source tables and write a
layered warehouse.
"""

__version__ = "0.1.0"
