"""Column expressions shared by the operators."""
from quarry.functions.columns import *
