"""The analyses, one module per subject.  Each function takes DataFrames and
returns a lazy DataFrame; each ``*_job`` reads the tables of a source folder
and runs one analysis."""
