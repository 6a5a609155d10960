"""Jobs over a folder of the lender's tables: each takes ``(spark, root)``
and returns the DataFrame it computes, writing any artefacts it owns below
the session's checkpoint folder."""
