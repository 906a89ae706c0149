SELECT * EXCLUDE (sources) FROM all_facts
