-- The pattern of a whole number.
'^[+-]?\d+$'
