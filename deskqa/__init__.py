"""deskqa: turn help-desk ticket exports into a question-and-answer dataset on Spark.

Every step is a DataFrame -> DataFrame function that chains with
``DataFrame.transform``.  Column builders live in :mod:`deskqa.functions`,
table operators in :mod:`deskqa.operators`, readers and writers in
:mod:`deskqa.sources`, runnable jobs over a folder of tables in
:mod:`deskqa.plans`, and continuous jobs in :mod:`deskqa.streaming`.
"""

__version__ = "0.1.0"
