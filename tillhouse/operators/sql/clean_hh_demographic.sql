SELECT DISTINCT trim(COLUMNS(* EXCLUDE household_key), ' '), household_key
FROM hh_demographic
