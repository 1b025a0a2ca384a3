"""gramweave: a PySpark engine for classifying large document collections.

Documents are tokenised into n-grams, the grams are weighted with TF-IDF,
and a smoothed multinomial Naive Bayes model is trained and applied, with
every stage a DataFrame-in, DataFrame-out operator and the model kept as
DataFrames so that neither the vocabulary nor the scores pass through the
Spark driver.
"""

__version__ = "0.1.0"
