"""DataFrame operators: conforming, audits, interval sweeps, pair counts, components, joins."""
