SELECT codproducto, nullif(descripcion, '') AS descripcion, valorcompradolar, totalstock, vunitario
FROM producto
