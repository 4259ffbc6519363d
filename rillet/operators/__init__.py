"""DataFrame operators: record transforms, tables, aggregates, joins, changelogs,
read positions and topic upkeep. Each takes and returns DataFrames."""
