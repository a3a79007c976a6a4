-- Whether a reference is null or among the given keys.
{0} IS NULL OR {0} IN (FROM {1})
