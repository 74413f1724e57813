"""learnflow: a PySpark warehouse for an online-learning site.

The site's database change feed and app behaviour logs become facts,
rule-routed dimension tables and daily summaries, in batch
(:mod:`learnflow.plans`) and as Structured Streaming jobs
(:mod:`learnflow.streaming`), built from DataFrame operators in
:mod:`learnflow.operators`.
"""
