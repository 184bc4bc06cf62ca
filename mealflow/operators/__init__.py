"""Reports, audits, integrity rules, graph and estimation jobs over DataFrames."""
