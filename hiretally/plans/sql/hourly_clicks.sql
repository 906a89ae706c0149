SELECT * EXCLUDE (conversions, qualified, unqualified) FROM metrics WHERE clicks IS NOT NULL
