"""DataFrame-to-DataFrame operators: generic building blocks and the domain reports."""
