"""Visit pipelines and reports, each a plain function from DataFrames to a
lazy DataFrame that chains with ``DataFrame.transform``."""
