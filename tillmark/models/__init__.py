"""Machine learning models that complement the rule-based segments and offers."""
