WITH r AS (SELECT row_number() OVER () AS rid, label, pref, alt FROM position_rules)
SELECT DISTINCT label, problem FROM (
  SELECT a.label, 'duplicate_label' AS problem FROM r a JOIN r b ON lower(a.label) = lower(b.label) AND a.rid <> b.rid
  UNION ALL SELECT label, 'bad_number' FROM r WHERE pref IS NULL OR pref NOT BETWEEN 1 AND 12 OR (alt IS NOT NULL AND alt NOT BETWEEN 1 AND 12)
  UNION ALL SELECT a.label, 'alt_equals_pref' FROM r a JOIN r b ON a.alt = b.pref
  UNION ALL SELECT a.label, 'alt_shared' FROM r a JOIN r b ON a.alt = b.alt AND a.pref IS DISTINCT FROM b.pref
  UNION ALL SELECT a.label, 'pref_alt_differs' FROM r a JOIN r b ON a.pref = b.pref AND a.alt IS DISTINCT FROM b.alt AND a.rid <> b.rid
)
