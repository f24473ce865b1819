SELECT DISTINCT * EXCLUDE (production, impact) FROM ${finite_fact}
