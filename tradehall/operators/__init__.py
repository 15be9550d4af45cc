"""Set-based DataFrame transformations. None of them publishes output."""
