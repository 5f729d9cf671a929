"""DataFrame-in, DataFrame-out operators of the assessment pipelines."""
