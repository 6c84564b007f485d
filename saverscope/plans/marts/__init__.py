"""The five cleaned series and the nine marts that are built from them."""
