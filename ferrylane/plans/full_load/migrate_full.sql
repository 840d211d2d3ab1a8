SELECT * FROM {{accepted_lines}} WHERE (SELECT bool_and(ok) FROM {{validate_gate}})
