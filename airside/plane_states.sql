-- The five states of a plane.
'in flight', 'ready for take off', 'malfunctioning', 'under mechanic inspection', 'ready for mechanic inspection'
