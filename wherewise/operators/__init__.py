"""DataFrame operators of the site-selection chain."""
