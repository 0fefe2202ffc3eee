"""Reading and writing: catalogue lines, export files, the store and result folders."""
