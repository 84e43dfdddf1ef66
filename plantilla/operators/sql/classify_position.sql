SELECT f.arrival_id, f.posicion, r.label, r.pref, r.alt
FROM signing_feed f LEFT JOIN position_rules r ON lower(f.posicion) = lower(r.label)
