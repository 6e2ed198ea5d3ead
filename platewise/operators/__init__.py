"""DataFrame-in, DataFrame-out building blocks. Operators hold no paths and run no actions
unless they fit a model or must fix a numbering."""
