SELECT *, len(payment_type_set) AS payment_type_count FROM pyr
