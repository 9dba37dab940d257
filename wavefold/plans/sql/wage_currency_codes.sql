-- Currency code found in each minimum-wage note.
SELECT ref_area_label, time, classif1_label, note_indicator_label,
       replace(replace(list_filter(string_split(note_indicator_label, ' '),
                                   lambda t: starts_with(t, '(') AND length(t) < 6)[1], '(', ''), ')', '') AS currency_unit
FROM minimum_wages
