"""The loyalty programme's business rules, implemented as DataFrame transformations."""
