"""DataFrame-to-DataFrame analyses over payments."""
