"""DataFrame transformations: cleaning, NAV, checks, quality reports, versions and dimensions."""
