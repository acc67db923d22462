"""Clinical cohort and survival analytics on Spark.

The package turns hospital stay, coded-fact, drug-mention and patient tables into one analysis row
per included patient, then describes that cohort and analyses one-year survival. Every operator takes
and returns Spark DataFrames, so patient-level rows stay on the executors; only small result
matrices (log-rank sums, Cox information matrices) ever reach the Spark driver.

Layout:
    sources     reading, validating and writing the input and output tables
    functions   column expressions (text normalisation, day arithmetic, statistics, formatting)
    operators   DataFrame -> DataFrame building blocks (units, episodes, diagnoses, drugs,
                scores, cohort, follow-up, survival curves, tests, Cox model, reports, checks)
    plans       whole jobs that read a folder of tables and return a result DataFrame
    streaming   incremental maintenance of comorbidity flags from a stream of coded facts
"""

__version__ = "0.1.0"
