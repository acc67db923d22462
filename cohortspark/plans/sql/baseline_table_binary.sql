{cohort},
{binary:0}
SELECT CAST(ordinal AS INTEGER) AS ordinal, variable,
    max(text) FILTER (WHERE stratum = 'whole') AS whole,
    max(text) FILTER (WHERE stratum = 'non_icu') AS non_icu,
    max(text) FILTER (WHERE stratum = 'icu') AS icu
FROM cells
GROUP BY ordinal, variable
