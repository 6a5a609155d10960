"""riskframe: credit-risk analytics as Spark DataFrame jobs.

The package profiles and cleans applicant tables, rolls loan-history tables up
to one row per applicant, splits and rebalances training data, trains and
evaluates default models with Spark MLlib, scores tables and streams into
approve / review / reject decisions, explains those decisions with tree
Shapley values and what-if grids, and audits approval rates across age groups.

Every operator takes and returns DataFrames; nothing is collected to the
Spark driver except model-sized artefacts (tree tables, fitted statistics).
"""

__version__ = "0.1.0"
