"""Spanish display headings for report columns."""

from pyspark.sql import DataFrame

HEADINGS = {
    # People
    "numrun": "N° de RUN",
    "numrut": "N° de RUT",
    "dvrut": "Dígito verificador",
    "id_profesional": "ID del profesional",
    "rut": "RUT",
    "name": "Nombre",
    "full_name": "Nombre completo",
    "age": "Edad",
    "phone": "Teléfono",
    "celular": "Celular",
    "mail_domain": "Dominio del correo",
    "address": "Dirección",
    "district": "Comuna",
    "city": "Ciudad",
    # Invoices
    "numfactura": "N° de factura",
    "issued": "Fecha de emisión",
    "net_text": "Neto",
    "tax_text": "IVA",
    "total_text": "Total",
    "size_class": "Categoría del monto",
    "payment": "Forma de pago",
    # Products
    "codproducto": "ID",
    "descripcion": "Descripción de Producto",
    "valorcompradolar": "Compra en USD",
    "totalstock": "Stock",
    "vunitario": "Precio unit.",
    "cost_usd": "Compra en USD",
    "cost_pesos": "Compra en pesos",
    "alert": "Alerta de stock",
    "offer": "Oferta",
    # Customers and cards
    "estado": "Estado",
    "standing": "Estado del crédito",
    "renta": "Renta mensual",
    "bracket": "Tramo de renta",
    "occupation": "Profesión u oficio",
    "customer_type": "Tipo de cliente",
    "enrol_year": "Año de inscripción",
    "mean_year": "Año promedio",
    "credit_text": "Cupo disponible",
    "bar_text": "Cupo máximo del año anterior",
    "compared_year": "Año de comparación",
    # Rentals
    "property_type": "Tipo de propiedad",
    "property_count": "Propiedades",
    "mean_rent": "Arriendo promedio",
    "mean_area": "Superficie promedio (m²)",
    "ratio": "Arriendo por m²",
    "price_class": "Clasificación",
    # Payroll
    "category": "Categoría",
    "branch": "Sucursal",
    "sueldo_base": "Sueldo base",
    "salary": "Sueldo base",
    "mean_salary": "Sueldo promedio (número)",
    "mean_text": "Sueldo promedio",
    "tickets": "Tickets",
    "sold": "Vendido",
    "sold_text": "Vendido ($)",
    "commission": "Comisión",
    "commission_text": "Comisión ($)",
    "status": "Estado civil",
    "status_end": "Término del estado civil",
    "hire_year": "Año de ingreso",
    "tenure": "Años de antigüedad",
    "dependants": "Cargas familiares",
    "insurer": "Isapre",
    "fund": "AFP",
    "health_bonus": "Bono Fonasa",
    "tenure_bonus": "Bono de antigüedad",
    "num": "N°",
    "band": "Tramo de antigüedad",
    "ticket": "N° de ticket",
    "health": "AFP / Isapre",
    "amount": "Monto",
    "bonus": "Bono por ticket",
    "with_bonus": "Sueldo con bono por ticket",
    "with_tenure": "Sueldo con bono de antigüedad",
    "education": "Nivel de educación",
    "rate": "Porcentaje del bono",
    "raise_amount": "Aumento",
    "new_salary": "Sueldo con aumento",
    # Consulting
    "profession": "Profesión",
    "engagements": "Asesorías",
    "bank_count": "Asesorías en banca",
    "bank_fees": "Honorarios en banca",
    "retail_count": "Asesorías en retail",
    "retail_fees": "Honorarios en retail",
    "total_count": "Total de asesorías",
    "total_fees": "Total de honorarios",
    "total_fee": "Total de honorarios",
    "mean_fee": "Honorario promedio",
    "min_fee": "Honorario mínimo",
    "max_fee": "Honorario máximo",
    "fees": "Honorarios",
    "fee": "Honorario",
    "nomempresa": "Empresa",
    "tier": "Nivel del cliente",
    # Library
    "libroid": "ID del libro",
    "title": "Libro",
    "copies": "Ejemplares",
    "loans": "Préstamos",
    "available": "Disponibles",
    "use_pct": "Porcentaje de uso",
    "use_level": "Nivel de uso",
    "prestamoid": "ID del préstamo",
    "student": "Estudiante",
    "programme": "Carrera",
    "days_late": "Días de atraso",
    "fine": "Multa base",
    "net_fine": "Multa neta",
}


def with_headings(report: DataFrame) -> DataFrame:
    """Rename columns to their Spanish headings, leaving unmapped columns unchanged."""
    return report.toDF(*(HEADINGS.get(name, name) for name in report.columns))
