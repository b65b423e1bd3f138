-- The terms of the column "text", in order.
regexp_extract_all(
    replace(replace(replace(translate(strip_accents(lower(text)), 'øłđ', 'old'), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'),
    '[\p{L}\p{N}]+')
